"""JSON documents held as text: layout detection and record extraction.

A landed JSON object can be a record array (compact or indented), a single
record, JSON Lines, or the column layout ``{column: {row label: value}}``.
Reading it with the wrong reader silently keeps only the first record, so the
layout is decided per document from its text first.  Everything is built from
Spark's VARIANT functions and higher-order array functions, so it runs inside
the JVM, one document per row, in parallel across documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions.numeric import decimal_text
from ledgerflow.operators.parallelism import spread

LAYOUTS = ("empty", "array", "columns", "object", "lines", "invalid")

# Fields of a sales record in a JSON document, and the type each is read as.
RECORD_FIELDS = (
    ("Id", "bigint"),
    ("Product", "string"),
    ("Category", "string"),
    ("Date", "string"),
    ("Revenue", "double"),
    ("Quantity", "bigint"),
    ("Weight", "double"),
    ("Color", "string"),
    ("Manufacturer", "string"),
    ("Country", "string"),
    ("Rating", "double"),
    ("Tags", "array<string>"),
    ("Shipping", "struct<Carrier:string,Days:bigint>"),
)

_END = "\u241Eend of text"

_NUMBER_TYPES = r"^(BIGINT|DOUBLE|DECIMAL.*|FLOAT|INT|SMALLINT|TINYINT)$"


def parse_whole(text: Column) -> Column:
    """The single JSON value the whole text holds, as VARIANT, else NULL.

    ``try_parse_json`` stops after the first value, so the text is wrapped in an
    array that ends with a mark: two values side by side or a truncated one then
    fail to parse, and text that closes the array early leaves the mark unread.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    whole = (F.size(items) == 2) & (F.try_variant_get(F.try_element_at(items, F.lit(2)), "$", "string") == _END)
    return F.when(whole, F.try_element_at(items, F.lit(1)))


def as_object(v: Column) -> Column:
    """A VARIANT object as ``map<string, variant>``; NULL for any other value."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """A VARIANT array as ``array<variant>``; NULL for any other value."""
    return F.try_variant_get(v, "$", "array<variant>")


def _non_blank_lines(body: Column) -> Column:
    lines = F.split(F.regexp_replace(body, "\r\n?", "\n"), "\n", -1)
    return F.filter(lines, lambda s: ~s.rlike(r"^\s*$"))


def _parsed(df: DataFrame, body: str, keep: tuple[str, ...] | None) -> DataFrame:
    """Parse every document once and keep the views later steps need as columns.

    Each expensive value (the parsed document, its array and object views, the
    inner member maps) is computed in its own projection and referenced by
    name afterwards, so Catalyst does not inline and re-evaluate it per use.
    """
    keep_cols = list(df.columns) if keep is None else list(keep)
    b = F.col(body)
    p1 = spread(df).select(*keep_cols, b.alias("_b"), parse_whole(b).alias("_whole"))
    p2 = p1.select(
        *keep_cols, "_b",
        as_array(F.col("_whole")).alias("_arr"),
        as_object(F.col("_whole")).alias("_obj"),
    )
    p3 = p2.select(
        *keep_cols, "_b", "_arr", "_obj",
        F.transform_values("_obj", lambda k, v: as_object(v)).alias("_members"),
        _non_blank_lines(F.col("_b")).alias("_lines"),
    )
    members = F.col("_members")
    is_columns = (F.size(members) >= 1) & F.forall(F.map_values(members), lambda m: m.isNotNull())
    lines = F.col("_lines")
    lines_ok = (F.size(lines) >= 2) & F.forall(lines, lambda s: as_object(parse_whole(s)).isNotNull())
    layout = (
        F.when(F.col("_b").isNull() | F.col("_b").rlike(r"^\s*$"), "empty")
        .when(F.col("_arr").isNotNull(), "array")
        .when(F.col("_obj").isNotNull() & is_columns, "columns")
        .when(F.col("_obj").isNotNull(), "object")
        .when(lines_ok, "lines")
        .otherwise("invalid")
    )
    names = F.array_distinct(F.flatten(F.transform(F.map_values(members), F.map_keys)))
    return p3.select(*keep_cols, "_arr", "_obj", "_members", "_lines", layout.alias("layout"), names.alias("_names"))


def with_layout(df: DataFrame, body: str = "body") -> DataFrame:
    """Append ``layout`` and ``record_count`` for each document in ``body``.

    Layout is the first rule that applies: ``empty`` (blank), ``array`` (one
    JSON array), ``columns`` (an object with at least one member, every member
    value an object), ``object`` (another object), ``lines`` (two or more
    non-blank lines, each an object), ``invalid`` (anything else).  The record
    count is the array length, 1 for an object, the non-blank line count, or
    the number of distinct inner member names of the column layout.
    """
    laid = _parsed(df, body, None)
    lay = F.col("layout")
    count = (
        F.when(lay == "array", F.size("_arr"))
        .when(lay == "object", F.lit(1))
        .when(lay == "lines", F.size("_lines"))
        .when(lay == "columns", F.size("_names"))
        .otherwise(F.lit(0))
    )
    return laid.select(*df.columns, "layout", count.cast("bigint").alias("record_count"))


def _record_maps() -> Column:
    """Per parsed document, an array of (label, record map) structs, by layout."""
    lay = F.col("layout")

    def labelled(items: Column, to_map) -> Column:
        idx = F.sequence(F.lit(0), F.size(items) - 1)
        return F.filter(
            F.transform(
                F.arrays_zip(idx.alias("i"), items.alias("v")),
                lambda z: F.struct(
                    z["i"].cast("string").alias("label"), to_map(z["v"]).alias("rec")
                ),
            ),
            lambda s: s["rec"].isNotNull(),
        )

    members = F.col("_members")
    columns = F.map_keys(members)
    inner = F.map_values(members)
    from_columns = F.transform(
        F.col("_names"),
        lambda name: F.struct(
            name.alias("label"),
            F.map_from_arrays(columns, F.transform(inner, lambda m: F.try_element_at(m, name))).alias("rec"),
        ),
    )
    empty = F.array().cast("array<struct<label:string,rec:map<string,variant>>>")
    return (
        F.when(lay == "array", labelled(F.col("_arr"), as_object))
        .when(lay == "object", F.array(F.struct(F.lit("0").alias("label"), F.col("_obj").alias("rec"))))
        .when(lay == "lines", labelled(F.col("_lines"), lambda s: as_object(parse_whole(s))))
        .when(lay == "columns", from_columns)
        .otherwise(empty)
    )


def field_value(rec: Column, name: str, type_name: str) -> Column:
    """One typed field of a record map; absent, null or mismatched values give NULL."""
    v = F.try_element_at(rec, F.lit(name))
    kind = F.schema_of_variant(v)
    if type_name == "string":
        return F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
    if type_name == "bigint":
        return F.when(kind == "BIGINT", F.try_variant_get(v, "$", "bigint"))
    if type_name == "double":
        return (
            F.when(kind.rlike(_NUMBER_TYPES), F.try_variant_get(v, "$", "double"))
            .when(kind == "STRING", decimal_text(F.try_variant_get(v, "$", "string")))
        )
    if type_name == "array<string>":
        return F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.try_variant_get(v, "$", type_name))
    inner = StructType.fromDDL(type_name.removeprefix("struct<").removesuffix(">"))
    fields = [field_value(as_object(v), f.name, f.dataType.simpleString()).alias(f.name) for f in inner]
    return F.when(as_object(v).isNotNull(), F.struct(*fields))


def record_maps(df: DataFrame, body: str = "body", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per record of every document with all its fields: ``keep``, label and rec (a map from name to VARIANT)."""
    return _parsed(df, body, keep).select(*keep, F.inline(_record_maps()))


def records(df: DataFrame, body: str = "body", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per record of every document, whatever its layout.

    ``record_label`` is the 0-based array index or non-blank line index as
    text, ``'0'`` for a single object, or the inner member name of the column
    layout.  Empty and invalid documents give no rows; count them with
    :func:`with_layout`.
    """
    rec = F.col("rec")
    return record_maps(df, body, keep).select(
        *keep,
        F.col("label").alias("record_label"),
        *[field_value(rec, n, t).alias(n) for n, t in RECORD_FIELDS],
    )
