"""One typed table per document type, with columns found in the documents themselves.

Where a member holds values of one kind, its column has that type; where kinds
differ, or nothing but nulls or empty objects occur, it is text: strings as they are, other
values as JSON.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versadoc.functions.json_text import json_reason, parsed
from versadoc.operators.documents import classify_documents
from versadoc.operators.snapshot import latest_versions
from versadoc.plans.doc_table import clock_version
from versadoc.plans.migration import job_folder
from versadoc.sources.tables import read_versions

#: Steps from a document to a value: a member's name, or ELEMENT for any element of an array.
ELEMENT = None
#: Folders that parsed documents are dealt into by type, so that writing one type's table leaves most others unread.
PARTS = 64
_NUMBERS = (T.IntegralType, T.DecimalType, T.DoubleType, T.FloatType)


def merged_type(schema: str) -> T.DataType:
    """The text that ``schema_of_variant_agg`` gives as a Spark type."""
    in_sql = re.sub(r"`(?:[^`]|``)*`|OBJECT<", lambda found: "STRUCT<" if found[0] == "OBJECT<" else found[0], schema)
    return T.DataType.fromDDL(in_sql)


def _member(value: Column, name: str) -> Column:
    for quote in "\"'":
        if quote not in name:
            return F.try_variant_get(value, f"$[{quote}{name}{quote}]", "variant")
    return F.try_element_at(F.try_variant_get(value, "$", "map<string,variant>"), F.lit(name))


def _anywhere(value: Column, steps: tuple, holds: Callable[[Column], Column]) -> Column:
    """Whether ``holds`` is true for some value that ``steps`` lead to."""
    if not steps:
        return F.coalesce(holds(value), F.lit(False))
    if steps[0] is ELEMENT:
        elements = F.try_variant_get(value, "$", "array<variant>")
        return F.coalesce(F.exists(elements, lambda element: _anywhere(element, steps[1:], holds)), F.lit(False))
    return _anywhere(_member(value, steps[0]), steps[1:], holds)


def _filled(value: Column) -> Column:
    return value.isNotNull() & ~F.is_variant_null(value)


def _fraction(value: Column) -> Column:
    """Whether a number isn't whole or doesn't fit 64 bits."""
    exact, near = F.try_variant_get(value, "$", "decimal(38,18)"), F.try_variant_get(value, "$", "double")
    whole = (exact == F.floor(exact)) & exact.between(-(1 << 63), (1 << 63) - 1) & (near == F.floor(near))
    return _filled(value) & ~F.coalesce(whole, F.lit(False))


def _places(of: T.DataType, steps: tuple = ()) -> Iterator[tuple[tuple, T.DataType]]:
    """Every place below a document with its merged type."""
    if isinstance(of, T.StructType):
        below = [((*steps, field.name), field.dataType) for field in of]
    else:
        below = [((*steps, ELEMENT), of.elementType)] if isinstance(of, T.ArrayType) else []
    for place, inner in below:
        yield place, inner
        yield from _places(inner, place)


def _path(steps: tuple) -> str:
    return "".join("[]" if step is ELEMENT else f".{step}" for step in steps).removeprefix(".")


def _is_struct(of: T.DataType) -> bool:
    return isinstance(of, T.StructType) and len(of) > 0


def _column_type(of: T.DataType, steps: tuple, fractions: set) -> str:
    """The column type for values of the merged type ``of``, in SQL."""
    if _is_struct(of):
        names = [field.name for field in of]
        if len({name.lower() for name in names}) < len(names):
            return "string"
        quoted = lambda name: name.replace("`", "``")
        return "struct<" + ",".join(f"`{quoted(field.name)}`:{_column_type(field.dataType, (*steps, field.name), fractions)}" for field in of) + ">"
    if isinstance(of, T.ArrayType):
        return f"array<{_column_type(of.elementType, (*steps, ELEMENT), fractions)}>"
    if isinstance(of, _NUMBERS):
        return "double" if steps in fractions else "bigint"
    return "boolean" if isinstance(of, T.BooleanType) else "string"


def _kind(of: T.DataType, steps: tuple, fractions: set) -> str:
    if _is_struct(of):
        return "struct"
    return "array" if isinstance(of, T.ArrayType) else {"bigint": "long"}.get(found := _column_type(of, steps, fractions), found)


def typed_table(documents: DataFrame, schema: T.StructType) -> tuple[DataFrame, list[tuple[str, str, int]]]:
    """The documents (uri, doc) as typed rows, and for each place its path, type and the documents with a value there.

    Columns have the members' names; one that differs from another only by
    case gets a number.  An object with such members is kept as text.
    """
    places = list(_places(schema))
    numbers = [steps for steps, of in places if isinstance(of, _NUMBERS) and not isinstance(of, T.IntegralType)]
    # An array's elements were seen only if some array isn't empty.
    bare = [steps for steps, of in places if steps[-1] is ELEMENT and isinstance(of, T.NullType)]
    checks = [(steps, _filled) for steps, _ in places] + [(steps, _fraction) for steps in numbers] + [(steps, lambda value: F.lit(True)) for steps in bare]
    found = documents.agg(*(F.count_if(_anywhere(F.col("doc"), *check)).alias(f"c{n}") for n, check in enumerate(checks))).first()
    fractions = {steps for steps, n in zip(numbers, found[len(places) :], strict=False) if n}
    unseen = {steps for steps, n in zip(bare, found[len(places) + len(numbers) :], strict=True) if not n}

    columns, taken = [F.col("uri")], {"uri"}
    for field in schema:
        name, number = field.name, 1
        while name.lower() in taken:
            number += 1
            name = f"{field.name}_{number}"
        taken.add(name.lower())
        member = _member(F.col("doc"), field.name)
        columns.append(F.try_variant_get(member, "$", _column_type(field.dataType, (field.name,), fractions)).alias(name))
    profile = [(_path(steps), _kind(of, steps, fractions), n) for (steps, of), n in zip(places, found, strict=False) if steps not in unseen]
    return documents.select(*columns), profile


def typed_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a typed table for every document type; returns the columns found, nested ones included.

    All tables come from one snapshot.  Documents that are no valid objects, or
    have no type, are listed in ``rejects``.  What reaches the driver is one
    schema per type.
    """
    folder = f"{job_folder(spark, 'typed_tables', tables_dir)}/run={clock_version()}"
    current = classify_documents(latest_versions(read_versions(spark, tables_dir).select("uri", "version", "content")))
    usable = F.coalesce(F.col("root") == "object", F.lit(False)) & F.col("doc_type").isNotNull()
    split = current.select("uri", "version", "doc_type", F.when(usable, parsed("content")).alias("doc"), F.when(~usable, F.col("content")).alias("content"), (~usable).alias("refused"))
    # By hash, as a type may be any text.
    split = split.withColumn("part", F.pmod(F.xxhash64("doc_type"), F.lit(PARTS)).cast("int"))
    split.write.partitionBy("refused", "part").parquet(f"{folder}/parsed")
    snapshot = spark.read.schema(split.schema).parquet(f"{folder}/parsed")

    reason = json_reason("content")
    refused = snapshot.where("refused").select("uri", "version", F.when(reason == "ok", "no_type").otherwise(reason).alias("reason"))
    refused.write.parquet(f"{folder}/rejects")
    documents, profiles = snapshot.where("not refused"), []
    merged = documents.groupBy("part", "doc_type").agg(F.schema_of_variant_agg("doc").alias("schema")).orderBy("doc_type").collect()
    for number, row in enumerate(merged, 1):
        table, profile = typed_table(documents.where((F.col("part") == row["part"]) & (F.col("doc_type") == row["doc_type"])), merged_type(row["schema"]))
        table.write.parquet(f"{folder}/tables/{number}")
        profiles += [(row["doc_type"], f"{folder}/tables/{number}", *place) for place in profile]
    # The list of tables: where each type's rows lie, and what they hold.
    columns = spark.createDataFrame(profiles, "doc_type string, location string, path string, data_type string, documents long")
    columns.coalesce(1).write.parquet(f"{folder}/columns")
    return spark.read.parquet(f"{folder}/columns").select("doc_type", "path", "data_type", "documents")
