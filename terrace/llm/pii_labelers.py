"""Patterns that extract candidate PII spans, and the labeling functions that vote on them.

All patterns run in linear time and constant stack depth in Java, even on long runs of digits or
letters: quantifiers are possessive, and a lookbehind prevents a match from restarting inside a run.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrace.llm.documents import let

# Gazetteers: common given names, street types, email providers, card issuer prefixes,
# country calling codes, well-known access key prefixes, and placeholder values.
GIVEN_NAMES = """
    Ahmed Alice Ana Andrew Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Fatima George Hans Isabel James Jane Jean Jennifer John Jose Joseph Juan
    Julia Karen Laura Linda Lucas Luis Maria Marie Mary Michael Mohammed Olivia Patricia Paul Peter
    Pierre Priya Richard Robert Sarah Sofia Sophie Stefan Susan Thomas Wei William
""".split()
STREET_TYPES = "Avenue Boulevard Court Drive Lane Place Road Square Street Way".split()
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton yahoo".split()
CARD_ISSUERS = "34 37 4 51 52 53 54 55 6011 65".split()
CALLING_CODES = "1 33 34 39 44 49 52 55 61 81 86 91".split()
KEY_PREFIXES = "AIza AKIA ASIA ghp_ glpat- sk_live_ xoxb-".split()
PLACEHOLDERS = (
    "0.0.0.0 127.0.0.1 4111111111111111 changeme example placeholder xxxx".split()
)

# Context keywords that, just before a span, indicate a specific PII type or a non-PII value.
NAME_CUES = "Dear Dr Miss Mr Mrs Ms Name Prof Regards Signed".split()
SECRET_CUES = "bearer key passwd password pwd secret token".split()
PHONE_CUES = "call cell fax mobile phone tel".split()
CARD_CUES = "amex card credit mastercard visa".split()
MAIL_CUES = "contact email mail write".split()
IMPERSONAL_CUES = (
    "build checksum commit invoice isbn license order sha sku version".split()
)

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_DIGIT = "[0-9]"


def any_of_pattern(words: Sequence[str]) -> str:
    """Build a regex that matches any of ``words`` literally."""
    return "(?:" + "|".join(rf"\Q{word}\E" for word in words) + ")"


@dataclass(frozen=True)
class SpanFinder:
    """A rule that extracts leftmost non-overlapping ``pattern`` matches as ``kind`` candidates.

    Texts without ``trigger`` can't match and are skipped. ``check`` validates a match's format,
    ``listed`` is a gazetteer pattern, and ``cues`` are keywords that may precede a match. If
    ``certain`` is set, matches that pass validation are treated as PII regardless of the votes.
    """

    kind: str
    pattern: str
    trigger: str
    cues: Sequence[str]
    check: Callable[[Column], Column] | None = None
    listed: str | None = None
    certain: bool = False


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def to_luhn_term(digit: Column, index: Column) -> Column:
            doubled = F.translate(digit, "0123456789", "0246813579")
            return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), to_luhn_term
        )
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn)


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _always_true(_: Column) -> Column:
    return F.lit(True)


FINDERS = (
    SpanFinder(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        cues=MAIL_CUES,
        check=_always_true,
        listed=rf"@{any_of_pattern(MAIL_PROVIDERS)}\.",
        certain=True,
    ),
    SpanFinder(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        trigger=_DIGIT,
        cues=("address", "client", "host", "ip", "server"),
        check=_is_ip_address,
        certain=True,
    ),
    SpanFinder(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        trigger=_DIGIT,
        cues=CARD_CUES,
        check=_is_card_number,
        listed=f"^{any_of_pattern(CARD_ISSUERS)}",
        certain=True,
    ),
    SpanFinder(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        trigger=_DIGIT,
        cues=PHONE_CUES,
        check=_is_phone_number,
        listed=rf"^\+{any_of_pattern(CALLING_CODES)}",
        certain=True,
    ),
    SpanFinder(
        "email",
        rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++ ?[\[(]at[\])] ?\w++(?:(?:\.| ?[\[(]dot[\])] ?)\w++)++",
        trigger=r"at[\])]",
        cues=MAIL_CUES,
        check=_always_true,
        listed=any_of_pattern(MAIL_PROVIDERS),
    ),
    SpanFinder(
        "card",
        r"(?<![\w.])[0-9]{13,19}+(?!\w)",
        trigger=_DIGIT,
        cues=CARD_CUES,
        check=_is_card_number,
        listed=f"^{any_of_pattern(CARD_ISSUERS)}",
    ),
    SpanFinder(
        "phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        trigger=_DIGIT,
        cues=PHONE_CUES,
        check=lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
    ),
    SpanFinder(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        trigger=_DIGIT,
        cues=("security", "ssn", "tax"),
        check=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    SpanFinder(
        "secret",
        rf"(?<![\w-])(?={any_of_pattern(KEY_PREFIXES)}|(?=[A-Za-z_-]*+[0-9])[0-9_-]*+[A-Za-z])[\w-]{{8,}}+",
        trigger="[0-9_-]|A[IKS][Iz][Aa]",
        cues=SECRET_CUES,
        check=lambda value: (F.length(value) >= 16) & value.rlike("[A-Za-z0-9]{12}"),
        listed=f"^{any_of_pattern(KEY_PREFIXES)}",
    ),
    SpanFinder(
        "secret",
        r"""(?<==|= |=["']|= ["']|: ["'])[^\s"'=]{6,}+""",
        trigger="[=:]",
        cues=SECRET_CUES,
    ),
    SpanFinder(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,3}}",
        trigger=_DIGIT,
        cues=("address", "lives", "resides"),
        listed=rf" {any_of_pattern(STREET_TYPES)}\b",
    ),
    SpanFinder(
        "name",
        rf"(?={_CAPITALISED} \p{{Lu}})(?<!\p{{L}})(?!{any_of_pattern(NAME_CUES)} )"
        rf"{_CAPITALISED}(?: {_CAPITALISED}){{1,2}}",
        trigger="",
        cues=NAME_CUES,
        listed=rf"(?:^| ){any_of_pattern(GIVEN_NAMES)} ",
    ),
)

KINDS = tuple(dict.fromkeys(finder.kind for finder in FINDERS))

# Maps each labeler to the vote it casts when it fires; otherwise it abstains.
LABELERS = {
    "regex_well_formed": 1,
    "regex_malformed": -1,
    "regex_date": -1,
    "regex_monotonous": -1,
    "gazetteer_listed": 1,
    "gazetteer_placeholder": -1,
    "context_personal": 1,
    "context_impersonal": -1,
    "context_unsupported": -1,
}


def select_by_finder(
    finder_id: Column, selector: Callable[[SpanFinder], Column | None]
) -> Column:
    """Return ``selector``'s result for the finder at index ``finder_id``, or null if it is None."""
    branches = [(i, selector(finder)) for i, finder in enumerate(FINDERS)]
    return F.coalesce(
        *[F.when(finder_id == i, value) for i, value in branches if value is not None]
    )


def apply_labelers(finder_id: Column, value: Column, left_context: Column) -> Column:
    """Return flags for which ``LABELERS`` fire on a span's ``value`` and ``left_context``."""

    def is_preceded_by(cues: Sequence[str]) -> Column:
        return left_context.rlike(
            rf"(?i)(?<!\p{{L}}){any_of_pattern(cues)}(?:\W+\p{{L}}+){{0,2}}\W*$"
        )

    def build_flags(checks: Column) -> Column:
        is_valid = checks["passes"].eqNullSafe(True)
        is_invalid = checks["passes"].eqNullSafe(False)
        # Ignore gazetteer matches on malformed values: a fifth of all numbers have a card prefix.
        in_gazetteer = checks["listed"].eqNullSafe(True) & ~is_invalid
        has_cue = checks["cued"]
        flags = {
            "regex_well_formed": is_valid,
            "regex_malformed": is_invalid,
            "regex_date": value.rlike("(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]"),
            "regex_monotonous": value.rlike(
                r"^(\p{L}++) \1(?!\p{L})|^(\w)(?:\W?\2)++$"
            ),
            "gazetteer_listed": in_gazetteer,
            "gazetteer_placeholder": value.rlike(f"(?i){any_of_pattern(PLACEHOLDERS)}"),
            "context_personal": has_cue,
            "context_impersonal": is_preceded_by(IMPERSONAL_CUES),
            "context_unsupported": ~(is_valid | in_gazetteer | has_cue),
        }
        return F.array(*[flags[name] for name in LABELERS])

    checks = F.struct(
        select_by_finder(
            finder_id, lambda finder: finder.check and finder.check(value)
        ).alias("passes"),
        select_by_finder(
            finder_id, lambda finder: finder.listed and value.rlike(finder.listed)
        ).alias("listed"),
        select_by_finder(finder_id, lambda finder: is_preceded_by(finder.cues)).alias(
            "cued"
        ),
    )
    return let(checks, build_flags)
