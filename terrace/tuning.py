"""Session overrides for tuning parameters, which affect execution but never results."""

from dataclasses import fields

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.terrace."


def apply_conf_overrides[T](config_class: type[T], spark: SparkSession) -> T:
    """Instantiate a dataclass, overriding its defaults with ``spark.terrace.<field>`` settings."""
    overrides = {
        field: spark.conf.get(CONF_PREFIX + field.name, None)
        for field in fields(config_class)
    }
    return config_class(
        **{field.name: field.type(value) for field, value in overrides.items() if value}
    )
