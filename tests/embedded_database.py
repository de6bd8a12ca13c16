"""A temporary in-memory Derby database. Derby ships with Spark and runs inside its JVM."""

from gustline.schemas import DOUBLE, INT, TEXT, TIME

_COLUMN_TYPES = {INT: "INT", DOUBLE: "DOUBLE", TEXT: "CLOB", TIME: "TIMESTAMP"}
