"""Records of downloaded exports: lines put together across chunk borders, and parsed strictly.

A download is a sequence of chunks that may be cut anywhere, also inside a character. Only the first
and last piece of a chunk can belong to a longer line; all others are whole lines where they lie.
Line numbers follow from the line ends counted before each chunk, first within blocks of chunks and
then over blocks, so that a download with very many chunks is spread over tasks.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur._executor import ship_with_tasks
from larkspur.operators.payloads import chunk_kept

ship_with_tasks(__name__)

#: Chunk numbers that share a block.
BLOCK = 256
#: What may surround a record on its line.
PADDING = b" \t\r"
#: One character a byte, so that any bytes can be split as text and turned back.
_BYTES = "ISO-8859-1"

PARSED = "request_id long, line_no long, valid boolean, id long, ok boolean, name string, blob string, line binary"
RECORD_COLUMNS = ["request_id", "line_no", "id", "ok", "name", "blob"]
REJECTED_COLUMNS = ["request_id", "line_no", "line"]


def request_lines(chunks: DataFrame) -> DataFrame:
    """``request_id, line_no, line`` (bytes) of every line of each download's kept chunks in order,
    numbered from 1; blank lines and what follows the last line end are lines too."""
    own = chunks.filter(chunk_kept(F.col("payload"))).select(
        "request_id", F.floor(F.col("chunk_no") / BLOCK).alias("block"), "chunk_no", "payload"
    )
    # One exchange serves the removal of repeats, the window and the join.
    distinct = own.repartition("request_id", "block").dropDuplicates(["request_id", "block", "chunk_no", "payload"])
    pieces = distinct.withColumn("pieces", F.split(F.decode("payload", _BYTES), "\n")).withColumn("breaks", F.size("pieces") - 1)
    in_block = Window.partitionBy("request_id", "block").orderBy("chunk_no", "payload")
    placed = pieces.select(
        "request_id", "block", "pieces", "breaks", F.row_number().over(in_block).alias("place"),
        (F.sum("breaks").over(in_block) - F.col("breaks")).alias("before"),
    )
    blocks = pieces.groupBy("request_id", "block").agg(F.sum("breaks").alias("breaks"))
    over_blocks = Window.partitionBy("request_id").orderBy("block")
    starts = blocks.select("request_id", "block", (F.sum("breaks").over(over_blocks) - F.col("breaks")).alias("start"))
    parts = placed.join(starts, ["request_id", "block"]).select(
        "request_id", "block", "place", "breaks", (F.col("start") + F.col("before") + 1).alias("first"), F.posexplode("pieces").alias("at", "piece")
    ).withColumn("line_no", F.col("first") + F.col("at"))
    inside = (F.col("at") > 0) & (F.col("at") < F.col("breaks"))
    in_order = F.array_sort(F.collect_list(F.struct("block", "place", "piece")))
    joined = parts.filter(~inside).groupBy("request_id", "line_no").agg(F.array_join(in_order["piece"], "").alias("piece"))
    lines = parts.filter(inside).select("request_id", "line_no", "piece").unionByName(joined)
    return lines.select("request_id", "line_no", F.encode("piece", _BYTES).alias("line"))


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def parse_record(line: bytes) -> tuple | None:
    """``id, ok, name, blob`` of a line that is exactly one JSON object, else None.

    A member of another type than expected is None: ``id`` must be written as an integer of 64 bits,
    ``ok`` as true or false, the others as strings. Half a surrogate pair, which no text can hold,
    becomes '?'. An object nested too deeply to parse (thousands of levels) counts as invalid."""
    import json

    whole = lambda digits: int(digits) if len(digits) <= 20 else None
    try:
        found = json.loads(line.strip(PADDING).decode("utf-8"), parse_constant=_no_constant, parse_int=whole)
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, dict):
        return None
    number, ok = found.get("id"), found.get("ok")
    text = lambda value: value.encode("utf-8", "replace").decode() if isinstance(value, str) else None
    return (
        number if type(number) is int and -(1 << 63) <= number < 1 << 63 else None,
        ok if isinstance(ok, bool) else None,
        text(found.get("name")),
        text(found.get("blob")),
    )


def _parse(batches):
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.bool_(), pa.string(), pa.string(), pa.binary()]
    names = [field.split()[0] for field in PARSED.split(", ")]
    for batch in batches:
        rows = []
        for request, number, line in zip(*(batch.column(c).to_pylist() for c in ("request_id", "line_no", "line"))):
            if line.strip(PADDING):
                record = parse_record(line)
                rows.append((request, number, record is not None, *(record or (None,) * 4), None if record else line))
        columns = zip(*rows) if rows else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line that is not blank, with ``valid`` and either its members or the line as it was."""
    return lines.mapInArrow(_parse, PARSED)
