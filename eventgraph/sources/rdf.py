"""Read and write RDF text with one ``subject predicate object .`` line per triple."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, ltrim, struct, when

from eventgraph.functions import terms
from eventgraph.operators.reshape import expand_struct
from eventgraph.sources import files
from eventgraph.sources.text_files import read_text

TRIPLE_COLUMNS = ("subject", "predicate", "object", "is_edge", "datatype")

# The fastest gzip levels only partly match RDF's long repeated strings. Higher levels gain little.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FIVE"}
# Cap the rows per file because gzip is not splittable: each file is read by a single task.
ROWS_PER_FILE = 2_000_000


def write_lines(lines: DataFrame, path: str, compress: bool = True) -> None:
    """Write a single text column as a folder of part files, overwriting existing output."""
    writer = lines.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.options(**(GZIP_OPTIONS if compress else {})).text(path)


def write_terms(triples: DataFrame, path: str, compress: bool = True) -> None:
    """Write triples whose ``subject``, ``predicate`` and ``object`` are formatted terms."""
    line = concat_ws(" ", "subject", "predicate", "object", lit("."))
    write_lines(triples.select(line), path, compress)


def matching_patterns(spark: SparkSession, patterns: Sequence[str]) -> list[str]:
    """Return the glob patterns that match at least one path, raising if none do."""
    matched = [pattern for pattern in patterns if files.glob_exists(spark, pattern)]
    if not matched:
        raise FileNotFoundError(f"No RDF files match {', '.join(patterns)}.")
    return matched


def read_lines(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Read ``line_text`` from all plain and gzip files that match any of the glob patterns."""
    return read_text(spark, matching_patterns(spark, patterns)).select("line_text")


def prefilter_by_predicates(lines: DataFrame, predicates: Iterable[str]) -> DataFrame:
    """Keep lines that may use one of the predicates; substring checks cost far less than parsing."""
    line = col("line_text")
    return lines.where(
        reduce(or_, (line.contains(f" <{name}> ") for name in sorted(predicates)))
    )


def read_terms(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed lines as ``subject``, ``predicate`` and ``object``, exactly as written."""
    return (
        spark.read.text(path).withColumns(terms.split_terms(col("value"))).drop("value")
    )


def parse_triples(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse well-formed ``line_text`` values into triples with bare predicates and unescaped text."""
    return _parse_lines(
        lines.where(col("line_text").rlike(terms.TRIPLE_LINE_PATTERN)), keep
    )


def parse_triples_permissive(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Like :func:`parse_triples`, but a malformed line produces a row with only ``bad_line`` set.

    Blank lines and comments are skipped.
    """
    line = col("line_text")
    data_lines = lines.where((ltrim(line) != "") & ~line.startswith("#"))
    flagged = data_lines.withColumn(
        "bad_line", when(~line.rlike(terms.TRIPLE_LINE_PATTERN), line)
    )
    sanitized = flagged.withColumn("line_text", when(col("bad_line").isNull(), line))
    return _parse_lines(sanitized, ["bad_line", *keep])


def _parse_lines(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    term = col("object")
    literal_value = terms.extract_term_value(term, col("datatype"))
    term_columns = terms.split_terms(col("line_text"))
    return (
        lines.withColumns(term_columns)
        .select(expand_struct(struct(*term_columns)), *keep)
        .withColumns(
            {"is_edge": term.startswith("_:"), "datatype": terms.extract_datatype(term)}
        )
        .withColumn("object", when(col("is_edge"), term).otherwise(literal_value))
        .withColumn("object", terms.unescape(term))
        .withColumn("predicate", terms.extract_term_value(col("predicate")))
        .select(*TRIPLE_COLUMNS, *keep)
    )
