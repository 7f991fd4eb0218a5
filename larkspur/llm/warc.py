"""WARC archives of web pages with a two-level capture index.

Pages are range-partitioned by a sort key, the address with its host reversed, so every archive
file covers one range of keys. Beside each archive lies its index: one line per record in key
order, cut into compressed blocks, and at the end a sparse directory with the first key of each
block. A lookup finds the file among the first keys of all files, the block by binary search in
the directory, the line by binary search in the block, and then reads just the bytes of the record.

A payload that occurs again is stored once; later pages get revisit records that refer to it.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur._executor import arrow_filesystem, ship_with_tasks
from larkspur.llm.text import read_table
from larkspur.workspace import new_run_folder, partitions

ship_with_tasks(__name__)

#: Payloads with fewer bytes are always stored.
LEAST_SHARED = 100
#: Records a compressed index block holds.
BLOCK = 200

_FILES = "first string, archive string, records long"
_CAPTURES = "id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def sort_key(url: Column, key: Column) -> Column:
    """``com,example,www)/path`` for an address, followed by the record's own number."""
    address = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(address, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    path = F.regexp_replace(address, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    turned = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    plain = F.regexp_replace(F.concat(turned, F.lit(")"), path), r"[\x00-\x20]", "+")
    return F.concat(plain, F.lit(" "), F.coalesce(key.cast("string"), F.lit("-")))


def _record(row: dict, date: str) -> bytes:
    import gzip
    import re

    payload = (row["html"] or "").encode("utf-8", "surrogatepass")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = row["refers_to"] is not None
    block = http if revisit else http + payload
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or "")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{row['id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{row['refers_to']}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n", 6, mtime=0)


def _writer(folder: str, date: str):
    def run(batches):
        import json
        import uuid
        import zlib

        name = f"{folder}/{uuid.uuid4().hex}.warc.gz"  # an attempt that is repeated leaves its file unused
        fs, path = arrow_filesystem(name)
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        archive = index = first = None
        at, place, lines, directory, records = 0, 0, [], [], 0

        def end_block():
            nonlocal place
            packed = zlib.compress("\n".join(lines).encode("utf-8", "surrogatepass"))
            directory.append((lines[0].rsplit(" ", 2)[0], place, len(packed)))
            index.write(packed)
            place += len(packed)
            lines.clear()

        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if archive is None:
                    archive, index = (fs.open_output_stream(p, compression=None) for p in (path, path + ".index"))
                    first = row["key"]
                record = _record(row, date)
                archive.write(record)
                lines.append(f"{row['key']} {at} {len(record)}")
                at, records = at + len(record), records + 1
                if len(lines) == BLOCK:
                    end_block()
        if archive is not None:
            if lines:
                end_block()
            tail = zlib.compress(json.dumps(directory).encode())
            index.write(tail + len(tail).to_bytes(8, "little"))
            archive.close()
            index.close()
            columns = [pa.array([first]), pa.array([name]), pa.array([records], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["first", "archive", "records"])

    return run


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Writes one record per row into archives under ``folder``; returns the table of archives:
    first key, path and number of records.

    Of rows with equal payloads of LEAST_SHARED bytes or more, the one with the smallest id holds
    the payload and the others refer to it. A null payload is empty, a null address is blank.
    Repeated rows get a record each. An empty table writes nothing.
    """
    own = pages.select(F.col(key).cast("long").alias("id"), F.col(url).alias("url"), F.col(payload).alias("html"))
    own = own.withColumn("digest", F.sha2(F.coalesce("html", F.lit("")), 256))
    long = own.filter(F.octet_length("html") >= LEAST_SHARED)
    again = long.groupBy("digest").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    # Written first, so that its size is known when the join is planned: where few payloads occur
    # again, the pages stay where they are.
    known = f"{new_run_folder(pages.sparkSession, 'payloads')}/again"
    again.select("digest", "least").write.parquet(known)
    again = pages.sparkSession.read.schema("digest string, least long").parquet(known)
    marked = own.join(again, "digest", "left").select(
        sort_key(F.col("url"), F.col("id")).alias("key"), "id", "url", "digest",
        F.when(F.col("least") != F.col("id"), F.col("least")).alias("refers_to"),
        # A revisit needs no payload, but its length is part of the record.
        "html",
    )
    ordered = marked.repartitionByRange(partitions(pages.sparkSession), "key").sortWithinPartitions("key")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return ordered.mapInArrow(_writer(folder, date), _FILES).checkpoint()


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one compressed record."""
    import gzip

    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    split = lambda text: dict(line.split(": ", 1) for line in text.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    fields = split(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, split(http), payload


class _Archive:
    """One archive file, read through its index."""

    def __init__(self, path: str):
        import json
        import zlib

        fs, path = arrow_filesystem(path)
        self.data, self.index = fs.open_input_file(path), fs.open_input_file(path + ".index")
        size = self.index.size()
        tail = int.from_bytes(self.index.read_at(8, size - 8), "little")
        self.directory = json.loads(zlib.decompress(self.index.read_at(tail, size - 8 - tail)))
        self.firsts = [first.encode() for first, _, _ in self.directory]
        self.block: tuple[int, list[bytes], list[bytes]] = (-1, [], [])

    def find(self, key: bytes) -> bytes | None:
        """The compressed record with this key."""
        import zlib
        from bisect import bisect_left, bisect_right

        number = bisect_right(self.firsts, key) - 1
        if number < 0:
            return None
        if number != self.block[0]:
            _, at, length = self.directory[number]
            lines = zlib.decompress(self.index.read_at(length, at)).split(b"\n")
            self.block = number, [line.rsplit(b" ", 2)[0] for line in lines], lines
        _, keys, lines = self.block
        i = bisect_left(keys, key)
        if i == len(keys) or keys[i] != key:
            return None
        _, at, length = lines[i].rsplit(b" ", 2)
        return self.data.read_at(int(length), int(at))


def _chooser(firsts: list[str]):
    def run(batches):
        from bisect import bisect_right

        known = [first.encode() for first in firsts]
        for batch in batches:
            files = [max(0, bisect_right(known, key.encode()) - 1) for key in batch.column("key").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("id"), pa.array(files, pa.int32())], names=["key", "id", "file"])

    return run


def _reader(archives: list[str]):
    def run(batches):
        import hashlib

        number, archive = None, None
        for batch in batches:
            rows = []
            for key, own, file in zip(*(batch.column(c).to_pylist() for c in ("key", "id", "file"))):
                if file != number:
                    number, archive = file, _Archive(archives[file])
                if not (found := archive.find(key.encode())):
                    continue
                fields, http, payload = parse_record(found)
                refers = fields.get("WARC-Refers-To")
                digest = fields["WARC-Payload-Digest"].removeprefix("sha256:") if refers else hashlib.sha256(payload).hexdigest()
                size = int(http["Content-Length"]) if refers else len(payload)
                rows.append((own, size, digest, fields["WARC-Type"], int(refers[10:-1]) if refers else None))
            columns = list(zip(*rows)) if rows else [()] * 5
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[f.split()[0] for f in _CAPTURES.split(", ")])

    return run


def read_captures(wanted: DataFrame, archives: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """Looks up the record of each row of ``wanted`` by address and id, and reads it.

    Returns id, payload_bytes, payload_digest (both of the whole payload, also for revisits),
    record_type and refers_to. Rows without a record have no result. The table of archives has a
    row per partition that wrote one, so its keys fit the driver.
    """
    files = sorted((r["first"].encode(), r["first"], r["archive"]) for r in archives.collect())
    keyed = wanted.select(sort_key(F.col(url), F.col(key)).alias("key"), F.col(key).cast("long").alias("id"))
    if not files:
        return keyed.sparkSession.createDataFrame([], _CAPTURES)
    placed = keyed.mapInArrow(_chooser([f for _, f, _ in files]), "key string, id long, file int")
    ordered = placed.repartitionByRange(partitions(wanted.sparkSession), "file", "key").sortWithinPartitions("file", "key")
    return ordered.mapInArrow(_reader([a for *_, a in files]), _CAPTURES)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every row of the ``pages`` table, then reads each record back through the index."""
    pages = read_table(spark, folder, "pages")
    archives = write_archives(pages, new_run_folder(spark, "warc"))
    return read_captures(pages, archives).withColumnRenamed("id", "page_id")
