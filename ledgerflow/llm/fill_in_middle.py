"""Fill-in-the-middle training texts.

A text is cut at two random places, and its parts are put in another order, so
that a model learns to write what is missing between two given parts. Cuts fall
between units: a run of the letters A to Z, or any other single character.

Each Arrow batch is worked on as a whole: the units of all texts form one list
array over the texts' own bytes, which is flattened with the position of each
unit's text; units are numbered within their text, filtered by the part that
they fall into, gathered into lists again and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CHUNK = 4 << 20            # bytes of text worked on at a time; a longer text is worked on alone
DRAWS = ["h1", "h2", "h3", "h4"]


def unit_lists(texts: pa.Array) -> pa.LargeListArray:
    """The units of each text, as views on its bytes; ``texts`` holds no nulls."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.empty(0, np.uint8)
    letter = ((raw | 32) >= ord("a")) & ((raw | 32) <= ord("z"))
    starts = (raw & 0xC0) != 0x80  # first byte of a character
    starts[1:] &= ~(letter[1:] & letter[:-1])
    inner = bounds[:-1] - bounds[0]
    starts[inner[inner < len(raw)]] = True
    at = np.flatnonzero(starts) + bounds[0]
    units = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(np.append(at, bounds[-1])), data or pa.py_buffer(b"")])
    return pa.LargeListArray.from_arrays(np.searchsorted(at, bounds), units)


def cut(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """Prefixes, middles and suffixes of texts cut after their ``first`` and ``second`` units."""
    lists = unit_lists(texts)
    units, parent = pc.list_flatten(lists), pc.list_parent_indices(lists)
    ordinal = pc.subtract(pa.array(np.arange(len(units))), pc.take(lists.offsets, parent))
    after = pc.add(pc.cast(pc.greater_equal(ordinal, pc.take(pa.array(first), parent)), pa.int8()),
                   pc.cast(pc.greater_equal(ordinal, pc.take(pa.array(second), parent)), pa.int8()))
    sizes = [first, second - first, np.diff(lists.offsets.to_numpy()) - second]
    lists = [pa.LargeListArray.from_arrays(np.append(0, size.cumsum()), pc.filter(units, pc.equal(after, role))) for role, size in enumerate(sizes)]
    return [pc.binary_join(part, pa.scalar(b"", pa.large_binary())).cast(pa.large_string()) for part in lists]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = np.append(0, np.asarray(pc.fill_null(pc.binary_length(batch["text"]), 0), np.int64).cumsum())
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(size, size[at] + CHUNK, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   share: int = 90, suffix_first: int = 20) -> DataFrame:
    """Every text as a fill-in-the-middle example: id, n (units), form, prefix_chars, middle_chars, output.

    ``share`` percent of the texts are cut. Of these, ``suffix_first`` percent
    take the form ``spm``, suffix before prefix, and the others ``psm``; the middle is always
    last. The other texts stay as they are (``plain``, without lengths), as do
    empty ones and those that hold a marker. Draws depend on the seed and the id
    alone, so reruns agree, and rows that share an id, or have none, share their
    draws. A null text counts as empty. Repeated rows are all returned; other
    columns are left out. A text is worked on whole, however long it is.
    """
    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint").alias(h) for i, h in enumerate(DRAWS)]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), *draws)
    out = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("n", T.LongType()),
                        T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
                        T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType())])

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            text = batch["text"]
            n = np.diff(unit_lists(text).offsets.to_numpy())
            h1, h2, h3, h4 = (batch[h].to_numpy() for h in DRAWS)
            marked = pc.match_substring_regex(text, "<[PSM]>").to_numpy(zero_copy_only=False)
            plain = (n == 0) | marked | (h3 % 100 >= share)
            one, two = np.where(plain, 0, h1 % (n + 1)), np.where(plain, 0, h2 % (n + 1))
            prefix, middle, suffix = cut(text, np.minimum(one, two), np.maximum(one, two))
            spm = ~plain & (h4 % 100 < suffix_first)
            join = lambda *parts: pc.binary_join_element_wise(*[pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in (*parts, "")])
            output = pc.case_when(pa.StructArray.from_arrays([pa.array(plain), pa.array(spm)], ["plain", "spm"]), text.cast(pa.large_string()),
                                  join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle), join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
            form = pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm")), pa.string())
            length = lambda part: pc.if_else(pa.array(plain), pa.scalar(None, pa.int64()), pc.utf8_length(part).cast(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(n, pa.int64()), form, length(prefix), length(middle), output.cast(pa.string())], names=out.names)

    return rows.mapInArrow(transform, out).withColumnRenamed("id", id_col)


def restored(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The original text, rebuilt from an example and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "<[PSM]>", -1)  # an empty string, then prefix, suffix and middle, or suffix, prefix and middle
    return (F.when(form == "psm", F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2)))
            .when(form == "spm", F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1))).otherwise(output))


def example_digests(examples: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Examples with SHA-256 digests of their output and of the text rebuilt from it, in place of the output."""
    return examples.select(id_col, "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored(), 256).alias("restored_sha256"))
