"""Raw JSON-lines landing text: validation, schema inference, parsing, quarantine and drift.

Lines are parsed inside the JVM with Spark's VARIANT functions; no row goes through Python.

* A line is **blank** when it holds only white space; blank lines yield nothing.
* A line is **valid** when the whole line is one JSON value.  Spark's JSON reader (and
  ``try_parse_json``) stop after the first value, so a line cut short fails but a line with a
  trailing comma would pass.  Wrapping the line as ``[<line>]`` and requiring exactly one element
  rejects trailing commas and trailing values too.
* A valid line holding an array yields one **object** per element; any other value is one object.
* The **kind** of a value is the VARIANT type name: BIGINT, DECIMAL, DOUBLE, STRING, BOOLEAN,
  OBJECT<...>, ARRAY<...>, or VOID for JSON null.

Field types are inferred the way Spark's JSON reader infers them (fields sorted by name, integers
as bigint, fractions as double, text mixed with anything as string, null-only as string, objects as
structs with sorted fields), by merging per-field VARIANT schemas with ``schema_of_variant_agg``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.specs import FeedSpec

CORRUPT = "_corrupt_record"


def json_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-blank lines with ``_malformed`` (boolean) and ``_objs`` (the line's JSON values as an
    array of VARIANT: the elements of an array line, or the single value).  Other columns kept."""
    # a repeated key is valid JSON; the last value counts
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    line = F.col(line_col)
    blank = F.regexp_like(line, F.lit(r"^\s*$"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    value = F.get(items, F.lit(0))
    is_array = F.schema_of_variant(value).startswith("ARRAY")
    objects = F.when(is_array, F.try_variant_get(value, "$", "array<variant>")).otherwise(
        F.array(value)
    )
    malformed = F.coalesce(F.size(items) != 1, F.lit(True))
    return lines.where(~blank).withColumns(
        {"_malformed": malformed, "_objs": F.when(malformed, F.lit(None)).otherwise(objects)}
    )


def json_objects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per JSON value of each line, plus one row per malformed line.

    Adds ``_obj`` (VARIANT, null for a malformed line), ``_kind`` (its VARIANT type name) and
    ``_malformed``.  Blank lines produce no row.  Other input columns are kept.
    """
    objects = F.coalesce("_objs", F.expr("array(CAST(NULL AS VARIANT))"))
    exploded = json_lines(lines, line_col).withColumn("_obj", F.explode(objects)).drop("_objs")
    return exploded.withColumn("_kind", F.schema_of_variant("_obj"))


def object_fields(objects: DataFrame) -> DataFrame:
    """One row per (object, top-level field): ``_field`` name and ``_value`` VARIANT."""
    fields = F.try_variant_get(F.col("_obj"), "$", "map<string,variant>")
    valid = objects.where(~F.col("_malformed") & F.col("_kind").startswith("OBJECT"))
    return valid.select("*", F.explode(fields).alias("_field", "_value"))


def value_kind(value: Column) -> Column:
    """VARIANT kind of a field value: BIGINT, STRING, DECIMAL(p,s), OBJECT<..>, VOID, ..."""
    return F.schema_of_variant(value)


# A type ends its schema or is followed by "," or ">"; a field of the same name is followed by ":".
_TYPE_TOKENS = [
    (r"\bOBJECT<", "struct<"),
    (r"\bARRAY<", "array<"),
    (r"\b(VARIANT|VOID|STRING|DATE|TIMESTAMP|TIMESTAMP_NTZ)(?=[,>]|$)", "string"),
    (r"\b(BIGINT|INT|SMALLINT|TINYINT)(?=[,>]|$)", "bigint"),
    (r"\bDECIMAL\((\d+),\s*0\)", "decimal(\\1,0)"),
    (r"\bDECIMAL\(\d+,\s*\d+\)", "double"),
    (r"\b(DOUBLE|FLOAT)(?=[,>]|$)", "double"),
    (r"\bBOOLEAN(?=[,>]|$)", "boolean"),
    (r":\s+", ":"),
    (r",\s+", ","),
]


def spark_type_of_kind(kind: Column) -> Column:
    """Map a merged VARIANT schema to the type Spark's JSON reader would infer (lower case).

    Integral decimals up to 18 digits are bigint; larger ones stay decimal.
    """
    out = kind
    for pattern, repl in _TYPE_TOKENS:
        out = F.regexp_replace(out, pattern, repl)
    # decimal(p,0) with p <= 18 fits a bigint.
    return F.regexp_replace(out, r"decimal\((1[0-8]|[1-9]),0\)", "bigint")


def spark_type_of_kind_text(kind: str) -> str:
    """Python twin of :func:`spark_type_of_kind` for a schema string already on the driver."""
    out = kind
    for pattern, repl in _TYPE_TOKENS:
        out = re.sub(pattern, repl, out)
    return re.sub(r"decimal\((1[0-8]|[1-9]),0\)", "bigint", out)


def infer_field_types(objects: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group and top-level field, the type Spark's JSON inference gives the field."""
    fields = object_fields(objects)
    merged = fields.groupBy(*group_cols, "_field").agg(
        F.schema_of_variant_agg("_value").alias("_merged")
    )
    return merged.select(
        *group_cols,
        F.col("_field").alias("field"),
        spark_type_of_kind(F.col("_merged")).alias("data_type"),
    )


def ordered_fields(found: dict[str, str], feed: FeedSpec | None) -> list[tuple[str, str]]:
    """Declared feed columns first (in feed order), then other fields sorted by name."""
    known = feed.record_names if feed is not None else []
    first = [(n, found[n]) for n in known if n in found]
    rest = sorted((n, t) for n, t in found.items() if n not in known)
    return first + rest


def inferred_schema(
    objects: DataFrame,
    feed: FeedSpec | None = None,
    fit_to: T.StructType | None = None,
) -> T.StructType:
    """The schema Spark's JSON reader would infer for ``objects`` (one small row per field).

    With ``fit_to`` (the schema of the table the batch goes to), a field that holds only nulls in
    this batch takes the table's type instead of string, so a batch that happens to carry no value
    for a field still appends.  Fields with values keep their inferred types.
    """
    fields = object_fields(objects)
    rows = (
        fields.groupBy("_field")
        .agg(F.schema_of_variant_agg("_value").alias("_merged"))
        .select(
            F.col("_field").alias("field"),
            spark_type_of_kind(F.col("_merged")).alias("data_type"),
            (F.col("_merged") == "VOID").alias("null_only"),
        )
        .collect()
    )
    known = {f.name: f.dataType.simpleString() for f in fit_to.fields} if fit_to is not None else {}
    found = {
        r["field"]: known[r["field"]] if r["null_only"] and r["field"] in known else r["data_type"]
        for r in rows
    }
    ordered = ordered_fields(found, feed)
    ddl = ", ".join(f"`{n}` {t}" for n, t in ordered)
    return T.DataType.fromDDL(f"struct<{ddl}>") if ddl else T.StructType([])


# A whole string, or a field's name and the number with a fraction or exponent after it.  Group 2 is a quote mark.
_STRING_OR_FRACTION = (
    r'("[^"]*+(")\s*+:\s*+)(-?\d++(?:\.\d++(?:[eE][+-]?\d++)?+|[eE][+-]?\d++))|("[^"]*+")'
)
# Control characters, which valid JSON does not hold, stand in for escapes while strings are looked for.
_ESCAPES = (("\\\\", "\x01\x01"), ('\\"', "\x01\x02"))


def _fractions_as_text(line: Column) -> Column:
    """``line`` with numbers such as 14.50 in quotes, as Spark's parser would drop their last zeros."""
    for escape, stand_in in _ESCAPES:
        line = F.replace(line, F.lit(escape), F.lit(stand_in))
    line = F.regexp_replace(line, _STRING_OR_FRACTION, "$1$2$3$2$4")
    for escape, stand_in in reversed(_ESCAPES):
        line = F.replace(line, F.lit(stand_in), F.lit(escape))
    return line


def _without_doubles(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _without_doubles(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_without_doubles(dt.elementType))
    return T.StringType() if isinstance(dt, T.DoubleType) else dt


def object_texts(lines: DataFrame, keep: list[str]) -> DataFrame:
    """One row per value of :func:`json_lines` output: its ``_text``, and ``_obj``, null for a malformed line.

    A value that is no object has no ``_text``; ``_corrupt_record`` holds it, or the whole malformed line.
    """
    text = _fractions_as_text(F.col("line"))
    is_array = F.ltrim("line").startswith("[")
    texts = F.when(is_array, F.from_json(text, T.ArrayType(T.StringType()))).otherwise(F.array(text))
    values = F.when(~F.col("_malformed"), F.arrays_zip(texts.alias("text"), F.col("_objs").alias("obj")))
    none = F.array(F.struct(F.lit(None).cast("string").alias("text"), F.expr("CAST(NULL AS VARIANT)").alias("obj")))
    rows = lines.select(*keep, "line", "_malformed", F.explode(F.coalesce(values, none)).alias("_value"))
    rows = rows.withColumns({"_obj": F.col("_value")["obj"], "_text": F.col("_value")["text"]})
    is_object = ~F.col("_malformed") & _is_object(F.col("_obj"))
    other = F.when(F.col("_malformed"), F.col("line")).otherwise(F.coalesce("_text", F.lit("null")))
    return rows.select(*keep, "_obj", F.when(is_object, F.col("_text")).alias("_text"), F.when(~is_object, other).alias(CORRUPT))


def parse_objects(lines: DataFrame, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """One typed row per object of :func:`json_lines` output, plus ``_corrupt_record``.

    Values are read from the line's own text by Spark's JSON parser: text stays as written (escapes
    decoded), numbers in text columns too (14.50), and missing fields are null.  A malformed line gives a
    row with every field null and its text in ``_corrupt_record``; so does a value that is no object, such as
    the 42 in ``[{"id": 1}, 42]``, whose other values are kept.
    """
    keep = keep or []
    if not schema.fields:
        return object_texts(lines, keep).select(*keep, CORRUPT)
    rows = object_texts(lines, keep).withColumn("_parsed", F.from_json("_text", _without_doubles(schema)))
    fields = [F.col("_parsed")[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]
    return rows.select(*keep, *fields, CORRUPT)


def _whole_number(text: Column) -> Column:
    """The number that ``text`` holds, without its fraction; null if it holds none or one too large."""
    return text.try_cast("decimal(38,18)").try_cast("bigint")


def parse_declared(lines: DataFrame, feed: FeedSpec, keep: list[str] | None = None) -> DataFrame:
    """The feed's record columns of every value of :func:`json_lines` output, and whatever they can't hold.

    No types are inferred, so one pass is enough and any mix of files gives the same columns.  Text stays as
    written; in a bigint column text with a number counts as that number without its fraction, other text
    as null.  ``other_fields`` maps the undeclared fields, and the bigint ones that lost something, to their
    JSON text; it is null where there are none.  ``_corrupt_record`` is as in :func:`parse_objects`.
    """
    keep = keep or []
    texts = T.StructType([T.StructField(n, T.StringType()) for n in feed.record_names])
    rows = object_texts(lines, keep).withColumn("_parsed", F.from_json("_text", texts))
    written = {n: F.col("_parsed")[n] for n in feed.record_names}
    values = {n: _whole_number(written[n]) if t == "bigint" else written[n] for n, t in feed.record}
    lossy = [
        F.when(~written[n].eqNullSafe(values[n].cast("string")), F.lit(n)) for n, t in feed.record if t == "bigint"
    ]
    kept = F.array_except(F.array(*[F.lit(n) for n in feed.record_names]), F.array(*lossy))
    fields = F.map_filter(F.try_variant_get("_obj", "$", "map<string,variant>"), lambda k, v: ~F.array_contains(kept, k))
    other = F.transform_values(fields, lambda k, v: F.to_json(v))
    return rows.select(
        *keep, *(c.alias(n) for n, c in values.items()), F.when(F.size(other) > 0, other).alias("other_fields"), CORRUPT
    )


def parse_lines(lines: DataFrame, feed: FeedSpec | None = None) -> DataFrame:
    """Parse raw JSON lines with an inferred schema, keeping malformed lines as corrupt records."""
    return parse_objects(json_lines(lines), inferred_schema(json_objects(lines), feed))


def _declared_kind_ok(value: Column, declared: str) -> Column:
    """Null fits every type, an integer a bigint, and all but objects and arrays fit text."""
    kind = value_kind(value)
    fits = kind == "BIGINT" if declared == "bigint" else ~kind.startswith("OBJECT") & ~kind.startswith("ARRAY")
    return kind.isNull() | (kind == "VOID") | fits


def _is_object(obj: Column) -> Column:
    return F.coalesce(F.schema_of_variant(obj).startswith("OBJECT"), F.lit(False))


def _type_error(obj: Column, feed: FeedSpec) -> Column:
    """Some declared field of ``obj`` holds a value that its column can't take."""
    checks = [
        ~_declared_kind_ok(F.try_variant_get(obj, f"$['{n}']", "variant"), t) for n, t in feed.record
    ]
    bad = checks[0]
    for c in checks[1:]:
        bad = bad | c
    return F.coalesce(bad, F.lit(False))


def _extra_field(obj: Column, feed: FeedSpec) -> Column:
    """``obj`` carries a top-level field outside the feed's record columns."""
    declared = F.array(*[F.lit(n) for n in feed.record_names])
    keys = F.map_keys(F.try_variant_get(obj, "$", "map<string,variant>"))
    return F.coalesce(F.size(F.array_except(keys, declared)) > 0, F.lit(False))


def line_checks(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """The feed's non-blank lines judged whole, before their objects are exploded.

    Adds ``_bad_shape`` (not valid JSON, or some value is not an object), ``_bad_type`` (some
    object has a declared field of another JSON kind), ``_extra`` (some object has an undeclared
    field) and ``_objects`` (number of values on the line).  One pass, no join.
    """
    parsed = json_lines(lines.where(F.col("feed") == feed.name))
    return parsed.withColumns(
        {
            "_bad_shape": F.col("_malformed") | F.exists("_objs", lambda o: ~_is_object(o)),
            "_bad_type": ~F.col("_malformed") & F.exists("_objs", lambda o: _type_error(o, feed)),
            "_extra": ~F.col("_malformed") & F.exists("_objs", lambda o: _extra_field(o, feed)),
            "_objects": F.coalesce(F.size("_objs"), F.lit(0)),
        }
    )


def quarantine(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Bad lines of one feed with their place and reason ('malformed' or 'type').

    Blank lines are never bad.  Malformed: not valid JSON, or not an object or array of objects.
    Type: some declared field of some object holds a value that its column can't take.
    """
    checked = line_checks(lines, feed)
    return checked.where(F.col("_bad_shape") | F.col("_bad_type")).select(
        "feed",
        "file_path",
        "line_no",
        "line",
        F.when(F.col("_bad_shape"), F.lit("malformed")).otherwise(F.lit("type")).alias("reason"),
    )


def good_lines(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """The feed's lines that are neither malformed nor carry a type error."""
    return line_checks(lines, feed).where(~F.col("_bad_shape") & ~F.col("_bad_type"))


def drift(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Per file of the feed, fields that are extra, missing or of another JSON kind."""
    feed_lines = lines.where(F.col("feed") == feed.name)
    fields = object_fields(json_objects(feed_lines)).select(
        "file_path", "_field", value_kind(F.col("_value")).alias("_vkind")
    )
    declared = feed_lines.sparkSession.createDataFrame(feed.record, "_field string, _declared string")
    declared = F.broadcast(declared)
    typed = fields.join(declared, "_field", "left")
    extra = typed.where(F.col("_declared").isNull()).select(
        "file_path", "_field", F.lit("extra").alias("issue")
    )
    kind_ok = (
        (F.col("_vkind") == "VOID")
        | ((F.col("_declared") == "bigint") & (F.col("_vkind") == "BIGINT"))
        | ((F.col("_declared") == "string") & (F.col("_vkind") == "STRING"))
    )
    wrong = typed.where(F.col("_declared").isNotNull() & ~kind_ok).select(
        "file_path", "_field", F.lit("type").alias("issue")
    )
    files = feed_lines.select("file_path").distinct()
    present = fields.select("file_path", "_field").distinct()
    missing = (
        files.crossJoin(declared.select("_field"))
        .join(present, ["file_path", "_field"], "left_anti")
        .select("file_path", "_field", F.lit("missing").alias("issue"))
    )
    return (
        extra.unionByName(wrong)
        .unionByName(missing)
        .distinct()
        .select("file_path", F.lit(feed.name).alias("feed"), F.col("_field").alias("field"), "issue")
    )
