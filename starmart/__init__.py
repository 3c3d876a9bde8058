"""starmart: turn dirty flat files into star-schema data marts and report on them, on Spark."""

__version__ = "0.1.0"
