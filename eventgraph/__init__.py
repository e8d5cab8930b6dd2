"""Turn event logs into a temporal property graph on Spark; export, load, query and analyse it."""

__version__ = "0.1.0"
