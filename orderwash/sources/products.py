"""The raw product file: a CSV whose header may be in any case, spacing and order."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.sources.tables import PRODUCT_MASTER_SCHEMA, conform

log = logging.getLogger(__name__)

#: Columns that a product file may lack.
OPTIONAL = ("DESCRIP", "PRICE", "COST", "supplier")


def read_products(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """The products in the file at ``path``, and the columns that it lacks.

    Column names match without regard to case and outer white space; unknown
    columns are ignored.  An optional column that the file lacks is null
    throughout; without another one the file is refused.  Text may hold commas,
    quotes (doubled) and line breaks, and keeps its white space; empty text is
    null.
    """
    text = (spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("mode", "FAILFAST")
        .csv(path))
    known = {c.strip().lower() for c in text.columns}
    missing = [f.name for f in PRODUCT_MASTER_SCHEMA if f.name.lower() not in known]
    if unusable := [name for name in missing if name not in OPTIONAL]:
        raise ValueError(f"product file {path} has no column {', '.join(unusable)}; its columns are {text.columns}")
    if missing:
        log.warning("product file %s has no column %s: null in every row", path, ", ".join(missing))
    filled = text.select(*(F.nullif(F.col(f"`{c.replace('`', '``')}`"), F.lit("")).alias(c) for c in text.columns))
    return conform(filled, PRODUCT_MASTER_SCHEMA), missing
