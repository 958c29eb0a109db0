"""Infer a site's route templates from request paths.

Paths with the same first segment and depth form a family. At each position in a family, a segment stays literal if the
position has low cardinality or many of the family's paths share the segment. Otherwise it is a parameter, so
``/product/17/red-kettle`` becomes ``/product/{id}/{slug}``. Frequencies count distinct paths rather than requests, so
that a single popular page does not become its own route.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.functions.fields import bytes_to_kb, parse_status_code
from logstrata.functions.measures import row_count, sum_columns, total_kb
from logstrata.functions.web import is_error, is_success, extract_path
from logstrata.operators.lookup import lookup_join
from logstrata.sources.scratch import materialize

# A number, a UUID or a long hexadecimal token.
_IDENTIFIER = (
    r"\A(?:\d+|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[0-9A-Fa-f]{16,})\z"
)
_EXTENSION = r"(\.[A-Za-z][A-Za-z0-9]{0,4})\z"
_FAMILY_KEY = ["section", "depth"]


def learn_path_templates(
    raw: DataFrame,
    max_distinct: int = 5,
    min_path_share: float = 0.2,
    min_section_share: float = 0.0005,
) -> DataFrame:
    """Return each inferred ``template`` with its traffic, number of distinct ``paths`` and most requested path.

    If a position has at most ``max_distinct`` values, all stay literal; otherwise only those in at least
    ``min_path_share`` of the family's paths do. A first segment stays literal if it has at least ``min_section_share``
    of all requests and is not just a scanner probe. Requests that do not start with a slash are excluded. Reads the
    raw layer, where slugs still have their hyphens.
    """
    requests = raw.filter(F.col("request").startswith("/"))
    parsed = requests.select(
        extract_path().alias("path"),
        parse_status_code().alias("status_code"),
        bytes_to_kb().alias("size"),
    )
    paths = parsed.groupBy("path").agg(
        row_count(),
        F.count_if(is_error()).alias("errors"),
        total_kb(),
        F.bool_or(is_success()).alias("served"),
    )
    segments = F.transform(
        F.array_remove(F.split("path", "/"), ""),
        lambda segment: F.regexp_replace(segment, _IDENTIFIER, "{id}"),
    )
    paths = _with_family(
        materialize(paths.withColumn("segments", segments)),
        max_distinct,
        min_section_share,
    )
    joined = lookup_join(
        paths,
        materialize(_literal_segments(paths, max_distinct, min_path_share)),
        _FAMILY_KEY,
    )

    def to_template_segment(segment: Column, position: Column) -> Column:
        is_literal = F.array_contains(
            "literals", F.struct(position.alias("position"), segment.alias("segment"))
        )
        return (
            F.when(position == 0, F.col("section"))
            .when(is_literal, segment)
            .otherwise(_placeholder(segment))
        )

    template = F.concat(
        F.lit("/"), F.array_join(F.transform("segments", to_template_segment), "/")
    )
    return joined.groupBy(template.alias("template")).agg(
        *sum_columns("requests"),
        row_count("paths"),
        *sum_columns("errors", "total_kb"),
        F.min(F.struct(-F.col("requests"), "path"))["path"].alias("top_path"),
    )


def _with_family(
    paths: DataFrame, max_distinct: int, min_section_share: float
) -> DataFrame:
    """Add ``depth`` and ``section``, which is the first segment or its placeholder."""
    paths = paths.withColumns(
        {
            "first": F.coalesce(F.get("segments", 0), F.lit("")),
            "depth": F.size("segments"),
        }
    )
    is_real = F.bool_or("served") | (F.count("*") > max_distinct)
    prefixes = paths.groupBy("first").agg(
        *sum_columns("requests"), is_real.alias("is_real")
    )
    is_frequent = (
        F.col("requests") >= min_section_share * paths.agg(F.sum("requests")).scalar()
    )
    sections = materialize(
        prefixes.filter(is_frequent & F.col("is_real")).select(
            "first", F.col("first").alias("section")
        )
    )
    section = F.coalesce("section", _placeholder(F.col("first")))
    return lookup_join(paths, sections, ["first"]).withColumn("section", section)


def _literal_segments(
    paths: DataFrame, max_distinct: int, min_path_share: float
) -> DataFrame:
    """Collect each family's literal (position, segment) pairs. The thresholds allow only a few per position."""
    segments = paths.select(
        *_FAMILY_KEY, F.posexplode("segments").alias("position", "segment")
    )
    counts = materialize(segments.groupBy(*segments.columns).agg(row_count("paths")))
    positions = counts.groupBy(*_FAMILY_KEY, "position").agg(
        row_count("values"), F.sum("paths").alias("family_paths")
    )
    is_literal = (F.col("values") <= max_distinct) | (
        F.col("paths") >= min_path_share * F.col("family_paths")
    )
    literals = lookup_join(counts, positions, [*_FAMILY_KEY, "position"]).filter(
        is_literal
    )
    return literals.groupBy(*_FAMILY_KEY).agg(
        F.collect_list(F.struct("position", "segment")).alias("literals")
    )


def _placeholder(segment: Column) -> Column:
    extension = F.regexp_extract(segment, _EXTENSION, 1)
    placeholder = F.when(extension == "", "{slug}").otherwise(
        F.concat(F.lit("{name}"), extension)
    )
    return F.when(segment == "{id}", segment).otherwise(placeholder)
