"""Run the lake layer steps as Structured Streaming queries over incoming files."""
