"""From landed JSON lines to typed bronze records, with every bad item set aside.

A line is parsed once into a VARIANT. An array gives one record per element, any other
JSON value one record at position 0; a line that is not JSON is one item at position
-1. Per-record verdicts are column expressions, and the truncate policy's "first bad
record of the line" is found inside the line's own array before exploding, so no
shuffle is needed anywhere in the chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airsift.functions import jsonvalues as J
from airsift.schemas import BRONZE_COLUMNS, BRONZE_TEXT_FIELDS, GEOMETRY_FIELDS, POLLUTANTS

# Reasons an item is set aside, in the order they are tested.
UNPARSABLE_LINE = "unparsable_line"
NOT_AN_OBJECT = "not_an_object"
BAD_OBJECTID = "bad_objectid"
MISSING_OBJECTID = "missing_objectid"
UNKNOWN_FIELD = "unknown_field"
BAD_VALUE = "bad_value"
AFTER_ERROR = "after_error"

ROW_POLICY = "row"
TRUNCATE_POLICY = "truncate"

# A line's records; a line that is not JSON is one item without a value.
_ITEMS = "coalesce(try_cast(_v AS array<variant>), array(_v))"


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with their parsed value ``_v`` (NULL when the line is not JSON)."""
    return lines.withColumn("_v", J.parse(F.col("line")))


def explode_records(lines: DataFrame) -> DataFrame:
    """One row per record of every parsable line: file_path, line_no, pos, record (VARIANT)."""
    items = F.expr(f"CASE WHEN _v IS NOT NULL THEN {_ITEMS} END")
    return parsed_lines(lines).select("file_path", "line_no", F.posexplode(items).alias("pos", "record"))


def record_error(record: Column, station_id: Column | None = None) -> Column:
    """The loader's verdict on one record: not_an_object, bad_objectid, or NULL when it passes.

    ``station_id`` is the record's converted id, if it is known already.
    """
    oid = J.field(record, "objectid")
    converted = J.coerce_integer(oid) if station_id is None else station_id
    return (
        F.when(~J.is_object(record), F.lit(NOT_AN_OBJECT))
        .when(converted.isNull() & oid.isNotNull(), F.lit(BAD_OBJECTID))
    )


def station_id_status(record: Column) -> tuple[Column, Column]:
    """(station_id, id_status) of an object record: ok, absent or error."""
    oid = J.field(record, "objectid")
    converted = J.coerce_integer(oid)
    status = (F.when(oid.isNull(), F.lit("absent"))
              .when(converted.isNotNull(), F.lit("ok")).otherwise(F.lit("error")))
    return converted, status


def coerce_station_ids(records: DataFrame) -> DataFrame:
    """Object records with their converted station id and conversion status."""
    objs = records.filter(J.is_object(F.col("record")))
    sid, status = station_id_status(F.col("record"))
    return objs.select("file_path", "line_no", "pos", sid.alias("station_id"), status.alias("id_status"))


def stringify_geometry(records: DataFrame) -> DataFrame:
    """Object records with ``geo_shape`` and ``geo_point_2d`` as stored JSON text."""
    objs = records.filter(J.is_object(F.col("record")))
    r = F.col("record")
    return objs.select("file_path", "line_no", "pos",
                       J.json_text(J.field(r, "geo_shape")).alias("geo_shape_text"),
                       J.json_text(J.field(r, "geo_point_2d")).alias("geo_point_text"))


def record_outcomes(lines: DataFrame, policy: str = ROW_POLICY, carry: tuple = ()) -> DataFrame:
    """Every record and every unparsable line with its fate under an error policy.

    Columns: file_path, line_no, pos, record (VARIANT, NULL for a bad line), line (of a bad
    line only), kept, reason, station_id. Under the row policy only the erring items are
    rejected. Under the truncate policy (a loader that stops at a line's first error), the
    first erring record of a line is rejected with its reason and every later record of the
    line is lost with reason ``after_error``. Line columns named in ``carry`` pass through.
    """
    if policy not in (ROW_POLICY, TRUNCATE_POLICY):
        raise ValueError(f"unknown error policy {policy!r}")
    parsed = parsed_lines(lines)
    record, pos = F.col("record"), F.col("pos")
    if policy == ROW_POLICY:
        # Each record's verdict is its own: explode first, then test each row in generated code.
        judged = parsed.select("file_path", "line_no", "line", *carry, F.posexplode(F.expr(_ITEMS)).alias("pos", "record"))
        verdict = record_error(record, F.col("station_id"))
    else:
        # The first erring record of a line is found inside the line's array, before exploding.
        items = parsed.withColumn("_items", F.expr(_ITEMS)).withColumn("_errors", F.transform("_items", lambda r: record_error(r)))
        first = F.array_position(F.transform("_errors", lambda e: e.isNotNull()), True) - 1
        judged = items.select("file_path", "line_no", "line", *carry, first.alias("_first"),
                              F.posexplode(F.arrays_zip("_items", "_errors")).alias("pos", "_item")) \
            .withColumn("record", F.col("_item._items"))
        after = (F.col("_first") >= 0) & (pos > F.col("_first"))
        verdict = F.when(after, F.lit(AFTER_ERROR)).otherwise(F.col("_item._errors"))
    bad_line = record.isNull()
    judged = judged.withColumn("station_id", J.coerce_integer(J.field(record, "objectid"))) \
        .withColumn("reason", F.when(bad_line, F.lit(UNPARSABLE_LINE)).otherwise(verdict))
    kept = F.col("reason").isNull()
    return judged.select(
        "file_path", "line_no", F.when(bad_line, -1).otherwise(pos).alias("pos"), "record",
        F.when(bad_line, F.col("line")).alias("line"), *carry, kept.alias("kept"), "reason",
        F.when(kept, F.col("station_id")).alias("station_id"))


def split_rejects(lines: DataFrame, policy: str = ROW_POLICY) -> DataFrame:
    """Outcome per record and unparsable line: file_path, line_no, pos, station_id, kept, reason."""
    return record_outcomes(lines, policy).select("file_path", "line_no", "pos", "station_id", "kept", "reason")


def raw_text(outcomes: DataFrame) -> Column:
    """What was rejected: the line of a line-level reject, else the record's JSON text."""
    return F.coalesce(F.col("line"), F.to_json(F.col("record")))


# Spark's type names for the JSON values a typed bronze field may hold, besides null and absence.
_TEXT_TYPE = "STRING"
_NUMBER_TYPE = r"BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\([0-9,]+\)"
_FIELD_TYPES = {**{n: _TEXT_TYPE for n in BRONZE_TEXT_FIELDS}, **{n: _NUMBER_TYPE for n in POLLUTANTS},
                "fecha_carg": _TEXT_TYPE}
# All fields' types joined in this order must match.
_TYPES_PATTERN = "^" + r"\|".join(f"(?:{t}|VOID|ABSENT)" for t in _FIELD_TYPES.values()) + "$"


def _field_types(record: Column) -> Column:
    """The types of the typed bronze fields of ``record``, joined by ``|`` (ABSENT when missing).

    One string column, tested by one pattern, keeps the generated code small.
    """
    return F.concat_ws("|", *[F.coalesce(F.schema_of_variant(J.field(record, n)), F.lit("ABSENT"))
                              for n in _FIELD_TYPES])


def _schema_error(record: Column, types: Column) -> Column:
    """Why a kept record cannot be a bronze row: missing_objectid, unknown_field, bad_value.

    ``types`` are the record's ``_field_types``.
    """
    unknown = F.size(F.array_except(J.object_keys(record), F.array(*[F.lit(c) for c in BRONZE_COLUMNS]))) > 0
    time_text = F.try_variant_get(J.field(record, "fecha_carg"), "$", "string")
    bad_time = time_text.isNotNull() & J.iso_instant(time_text).isNull()
    return (
        F.when(J.field(record, "objectid").isNull(), F.lit(MISSING_OBJECTID))
        .when(unknown, F.lit(UNKNOWN_FIELD))
        .when(~types.rlike(_TYPES_PATTERN) | bad_time, F.lit(BAD_VALUE))
    )


def typed_bronze_columns(record: Column, validated: bool = False) -> list[Column]:
    """The 18 bronze columns typed out of a conforming record.

    With ``validated`` the record is known to conform (every field of the right kind or
    null), so values are read without checking their kinds again.
    """
    out = []
    for name in BRONZE_COLUMNS:
        v = J.field(record, name)
        if name == "objectid":
            c = J.coerce_integer(v)
        elif name in GEOMETRY_FIELDS:
            c = J.json_text(v)
        elif validated:
            c = F.try_variant_get(v, "$", "double" if name in POLLUTANTS else "string")
            if name == "fecha_carg":
                c = J.iso_instant(c)
        elif name == "fecha_carg":
            c = J.iso_instant(J.text_value(v))
        elif name in POLLUTANTS:
            c = J.number_value(v)
        else:
            c = J.text_value(v)
        out.append(c.alias(name))
    return out


def conform_outcomes(lines: DataFrame, policy: str = ROW_POLICY, carry: tuple = ()) -> DataFrame:
    """All items with a final reason: the policy's verdict, then the bronze schema's."""
    outcomes = record_outcomes(lines, policy, carry).withColumn("_types", _field_types(F.col("record")))
    schema_err = F.when(F.col("kept"), _schema_error(F.col("record"), F.col("_types")))
    return outcomes.withColumn("reason", F.coalesce(F.col("reason"), schema_err)) \
        .withColumn("kept", F.col("reason").isNull())


def typed_outcomes(lines: DataFrame, policy: str = ROW_POLICY, carry: tuple = ()) -> DataFrame:
    """All items with lineage, reason and the 18 bronze columns, which count only where reason is NULL.

    Rejected items also have their ``raw_text``. Save this once to take both the bronze rows
    and the rejects from one reading of the lines (``split_typed``).
    """
    outcomes = conform_outcomes(lines, policy, carry)
    _, *others = typed_bronze_columns(F.col("record"), validated=True)
    return outcomes.select(F.col("station_id").alias("objectid"), *others, "file_path", "line_no", "pos",
                           *carry, "reason", F.when(~F.col("kept"), raw_text(outcomes)).alias("raw_text"))


def split_typed(outcomes: DataFrame, carry: tuple = ()) -> tuple[DataFrame, DataFrame]:
    """(bronze rows with lineage, rejects) of ``typed_outcomes``."""
    good = outcomes.filter(F.col("reason").isNull()).select(*BRONZE_COLUMNS, "file_path", "line_no", "pos", *carry)
    rejects = outcomes.filter(F.col("reason").isNotNull()) \
        .select("file_path", "line_no", "pos", "reason", "raw_text")
    return good, rejects


def conform_bronze(lines: DataFrame, policy: str = ROW_POLICY, carry: tuple = ()) -> tuple[DataFrame, DataFrame]:
    """(bronze rows with lineage, rejects) from landed lines.

    Bronze rows carry the 18 bronze columns plus file_path, line_no and pos. Rejects
    carry file_path, line_no, pos, reason and raw_text: the line for a line-level
    reject, else the record's JSON text.
    """
    return split_typed(typed_outcomes(lines, policy, carry), carry)


# Reference SQL (DuckDB) over ``landed_lines``: records, station ids and row-policy fates.
RECORDS_SQL = """
WITH l AS (SELECT file_path, line_no, line FROM landed_lines WHERE json_valid(line) AND trim(line) <> ''),
a AS (SELECT file_path, line_no, CASE WHEN json_type(line::JSON) = 'ARRAY' THEN json_extract(line::JSON, '$[*]')
        ELSE [line::JSON] END AS items FROM l)
SELECT file_path, line_no, CAST(unnest(range(len(items))) AS INTEGER) AS pos, unnest(items) AS r FROM a"""

_ID_SQL = """CASE json_type(r, '$.objectid')
    WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(r, '$.objectid') AS BIGINT)
    WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(r, '$.objectid') AS BIGINT)
    WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(r, '$.objectid') AS DOUBLE)) AS BIGINT)
    WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(r, '$.objectid') = 'true' THEN 1 ELSE 0 END
    WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(r, '$.objectid'), '\\s*[+-]?[0-9]+\\s*')
      THEN TRY_CAST(trim(json_extract_string(r, '$.objectid')) AS BIGINT) END
  END"""

COERCE_STATION_IDS_SQL = f"""
WITH rec AS ({RECORDS_SQL})
SELECT file_path, line_no, pos, {_ID_SQL} AS station_id,
  CASE WHEN json_type(r, '$.objectid') IS NULL THEN 'absent' WHEN ({_ID_SQL}) IS NOT NULL THEN 'ok' ELSE 'error' END
    AS id_status
FROM rec WHERE json_type(r) = 'OBJECT'"""

SPLIT_REJECTS_ROW_POLICY_SQL = f"""
WITH rec AS ({RECORDS_SQL}),
f AS (SELECT file_path, line_no, pos, CASE WHEN json_type(r) <> 'OBJECT' THEN 'not_an_object'
    WHEN json_type(r, '$.objectid') IS NOT NULL AND ({_ID_SQL}) IS NULL THEN 'bad_objectid' END AS reason,
    {_ID_SQL} AS sid FROM rec)
SELECT file_path, line_no, pos, CASE WHEN reason IS NULL THEN sid END AS station_id, reason IS NULL AS kept, reason
FROM f
UNION ALL
SELECT file_path, line_no, -1, NULL, false, 'unparsable_line' FROM landed_lines
WHERE NOT json_valid(line) OR trim(line) = ''"""

SPLIT_REJECTS_TRUNCATE_POLICY_SQL = f"""
WITH r AS ({SPLIT_REJECTS_ROW_POLICY_SQL}),
fb AS (SELECT file_path, line_no, min(pos) AS first_bad FROM r WHERE reason IS NOT NULL AND pos >= 0 GROUP BY 1, 2)
SELECT r.file_path, r.line_no, r.pos,
  CASE WHEN fb.first_bad IS NULL OR r.pos < fb.first_bad THEN r.station_id END AS station_id,
  (fb.first_bad IS NULL OR r.pos < fb.first_bad) AND r.kept AS kept,
  CASE WHEN fb.first_bad IS NOT NULL AND r.pos > fb.first_bad THEN 'after_error' ELSE r.reason END AS reason
FROM r LEFT JOIN fb USING (file_path, line_no)"""

_TEXT_KINDS = "('VARCHAR', 'NULL')"
_NUMBER_KINDS_SQL = "('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"
_ISO_SQL = ("'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?"
            "(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?'")
_TIME_TEXT = "json_extract_string(r, '$.fecha_carg')"
_BAD_TIME_SQL = (f"(json_type(r, '$.fecha_carg') = 'VARCHAR' AND (NOT regexp_full_match({_TIME_TEXT}, {_ISO_SQL})"
                 f" OR TRY_CAST(replace({_TIME_TEXT}, ',', '.') AS TIMESTAMPTZ) IS NULL))")
_WRONG_KIND_SQL = " OR ".join(
    [f"coalesce(json_type(r, '$.{n}') NOT IN {_TEXT_KINDS}, false)" for n in BRONZE_TEXT_FIELDS + ("fecha_carg",)]
    + [f"coalesce(json_type(r, '$.{n}') NOT IN {_NUMBER_KINDS_SQL}, false)" for n in POLLUTANTS])
_KNOWN_KEYS_SQL = "[" + ", ".join(f"'{c}'" for c in BRONZE_COLUMNS) + "]"

# Every item with its first reason (NULL when it becomes a bronze row), plus the record.
CONFORM_OUTCOMES_SQL = f"""
WITH rec AS ({RECORDS_SQL}),
f AS (SELECT file_path, line_no, pos, r, CASE WHEN json_type(r) <> 'OBJECT' THEN 'not_an_object'
    WHEN json_type(r, '$.objectid') IS NOT NULL AND ({_ID_SQL}) IS NULL THEN 'bad_objectid'
    WHEN json_type(r, '$.objectid') IS NULL THEN 'missing_objectid'
    WHEN len(list_filter(json_keys(r), lambda k: NOT list_contains({_KNOWN_KEYS_SQL}, k))) > 0 THEN 'unknown_field'
    WHEN {_WRONG_KIND_SQL} OR {_BAD_TIME_SQL} THEN 'bad_value' END AS reason,
    {_ID_SQL} AS station_id FROM rec)
SELECT file_path, line_no, pos, r, reason, station_id FROM f
UNION ALL
SELECT file_path, line_no, -1, NULL, 'unparsable_line', NULL FROM landed_lines
WHERE NOT json_valid(line) OR trim(line) = ''"""


def _typed_sql(name: str) -> str:
    text = f"json_extract_string(r, '$.{name}')"
    if name == "objectid":
        return "station_id AS objectid"
    if name == "fecha_carg":
        return f"TRY_CAST(replace({text}, ',', '.') AS TIMESTAMPTZ) AS fecha_carg"
    return f"CAST({text} AS DOUBLE) AS {name}" if name in POLLUTANTS else f"{text} AS {name}"


# Good records with lineage, typed as bronze rows (geometry left out).
GOOD_RECORDS_SQL = f"""
SELECT file_path, line_no, pos, {", ".join(_typed_sql(c) for c in BRONZE_COLUMNS if c not in GEOMETRY_FIELDS)}
FROM ({CONFORM_OUTCOMES_SQL}) WHERE reason IS NULL"""
