"""Exact token counts for documents of any length, computed by aligning overlapping chunks.

Long documents are split into overlapping chunks that are encoded on different executors. Tokens near a chunk
boundary may be wrong, so adjacent chunks are merged after a *unit* that both contain at the same offsets,
away from their boundaries. This merge is exact:

* For a SentencePiece BPE model the unit is a token. A token sequence is the BPE encoding of its text if and
  only if each pair of adjacent tokens is the encoding of that pair's text. After merging at a shared token,
  every such pair comes from one of the two chunks.
* For a `tokenizers` file the unit is a pre-tokenizer word. Words are encoded independently, and
  pre-tokenization proceeds identically from the end of any shared word.

If an overlap contains no shared unit, for example within a long run of one letter, the document is re-chunked
with a larger overlap. In the worst case it becomes a single chunk.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import PurePosixPath

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.llm.batches import text_bytes, iter_text_batches
from tradeloom.operators.lineage import save_with_metrics, union_all, written
from tradeloom.operators.skew import lookup_join
from tradeloom.session import get_shuffle_partitions

MAX_TOKENIZER_BYTES = 64 * 2**20

_OVERLAP_GROWTH_FACTOR = 4
_BOUNDARY_MARGIN_CHARS = 16
_CHUNK_SCHEMA = "row bigint, start bigint, last boolean"

# A unit's start and end character offsets, and the cumulative token count at its end.
Unit = tuple[int, int, int]


class SentencePieceEncoder:
    """Encoder backed by a SentencePiece BPE model."""

    def __init__(self, model_bytes: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        self.edge_chars = _BOUNDARY_MARGIN_CHARS

    def counts(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._model.encode(texts, num_threads=1)]

    def units(self, text: str) -> list[Unit]:
        offsets = self._model.encode_as_offset_mapping(text)["offsets"]
        return [(start, end, count) for count, (start, end) in enumerate(offsets, 1)]


class HuggingFaceEncoder:
    """Encoder backed by `tokenizers`. The chunk boundary margin is at least as long as the longest added token."""

    def __init__(self, model_bytes: bytes):
        self._model = tokenizers.Tokenizer.from_buffer(model_bytes)
        self._model.no_truncation()
        self._model.no_padding()
        added_tokens = self._model.get_added_tokens_decoder().values()
        self.edge_chars = max(
            [_BOUNDARY_MARGIN_CHARS, *(len(token.content) for token in added_tokens)]
        )

    def counts(self, texts: list[str]) -> list[int]:
        return [
            len(self._model.encode(text, add_special_tokens=False)) for text in texts
        ]

    def units(self, text: str) -> list[Unit]:
        encoding = self._model.encode(text, add_special_tokens=False)
        words = {}
        for count, (word_id, (start, end)) in enumerate(
            zip(encoding.word_ids, encoding.offsets), 1
        ):
            words[word_id] = (
                words[word_id][0] if word_id in words else start,
                end,
                count,
            )
        return list(words.values())


_ENCODERS = {".model": SentencePieceEncoder, ".json": HuggingFaceEncoder}


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    chunk_size: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes` and `n_tokens`, with the `n_chunks` and `overlap` used.

    The count matches encoding the whole text without BOS, EOS or padding tokens. Texts of up to `chunk_size`
    bytes are counted as a single chunk without a shuffle. Longer texts are split every `chunk_size`
    characters. Null and empty texts have no tokens, and invalid UTF-8 is decoded as U+FFFD. Rows with null or
    duplicate ids are counted independently, other columns are ignored, and empty input returns no rows.
    """
    if chunk_size < 1 or overlap < 1:
        raise ValueError("The chunk size and the overlap must be positive.")
    load = _make_encoder_loader(tokenizer_path)
    texts = docs.select("doc_id", text_bytes()).withColumn(
        "n_bytes", F.octet_length("text").cast("bigint")
    )
    is_long = F.col("n_bytes") > chunk_size

    count_schema = texts.drop("text").schema.add("n_tokens", "long")
    unchunked_counts = texts.filter(~is_long).mapInArrow(
        partial(_count_unchunked_tokens, load), count_schema
    )
    results = [unchunked_counts.selectExpr("*", "1L AS n_chunks", "0L AS overlap")]

    pending = written(
        texts.filter(is_long).withColumn("row", F.monotonically_increasing_id())
    )
    while True:
        merged_counts = _merge_chunk_counts(
            _encode_chunks(pending, load, max(chunk_size, 2 * overlap), overlap)
        )
        merged_counts, metrics = save_with_metrics(
            merged_counts, failed="count_if(NOT aligned)"
        )
        completed = pending.drop("text").join(merged_counts.filter("aligned"), "row")
        results.append(
            completed.selectExpr(
                "doc_id", "n_bytes", "n_tokens", "n_chunks", f"{overlap}L AS overlap"
            )
        )
        if not metrics["failed"]:
            return union_all(results)
        pending = written(
            lookup_join(
                pending, merged_counts.filter("NOT aligned").select("row"), ["row"]
            )
        )
        overlap *= _OVERLAP_GROWTH_FACTOR


def _make_encoder_loader(path: str) -> partial:
    """Return an encoder factory to call in tasks. It embeds the file contents, so workers need no local copy."""
    encoder_cls = _ENCODERS.get(PurePosixPath(path).suffix)
    if encoder_cls is None:
        raise ValueError(
            f"A tokenizer file must end in one of {', '.join(_ENCODERS)}: {path}"
        )
    with open(path, "rb") as file:
        model_bytes = file.read(MAX_TOKENIZER_BYTES + 1)
    if len(model_bytes) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} has more than {MAX_TOKENIZER_BYTES} bytes.")
    return partial(encoder_cls, model_bytes)


def _count_unchunked_tokens(
    load: partial, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = load()
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"]):
            counts = encoder.counts([text.decode(errors="replace") for text in texts])
            yield batch[rows].drop_columns("text").append_column(
                "n_tokens", pa.array(counts, pa.int64())
            )


def _encode_chunks(
    texts: DataFrame, load: partial, stride: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count, with `head` and `tail` maps from overlap units to cumulative token counts."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_id, raw_text in zip(batch["row"].to_pylist(), batch["text"]):
                text = raw_text.as_py().decode(errors="replace")
                starts = range(0, max(len(text) - overlap, 1), stride)
                yield pa.record_batch(
                    {
                        "row": [row_id] * len(starts),
                        "start": list(starts),
                        "last": [start == starts[-1] for start in starts],
                        "text": [
                            text[start : start + stride + overlap] for start in starts
                        ],
                    }
                )

    def get_overlap_units(
        units: Sequence[Unit], overlap_start: int, margin: int
    ) -> list[tuple[int, int]]:
        """Return (packed relative offsets, cumulative count) for units at least `margin` characters inside the overlap."""
        low = overlap_start + margin
        high = overlap_start + overlap - margin
        counts_by_span = {
            (start - overlap_start) << 32 | end - overlap_start: count
            for start, end, count in units
            if low <= start < end <= high
        }
        return list(counts_by_span.items())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        map_type = pa.map_(pa.int64(), pa.int64())
        for batch in batches:
            encoder = encoder or load()
            counts = []
            heads = []
            tails = []
            for text in batch["text"]:
                units = encoder.units(text.as_py())
                counts.append(units[-1][2] if units else 0)
                heads.append(get_overlap_units(units, 0, encoder.edge_chars))
                tails.append(get_overlap_units(units, stride, encoder.edge_chars))
            result_columns = {
                "tokens": counts,
                "head": pa.array(heads, map_type),
                "tail": pa.array(tails, map_type),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("row", "start", "last")}
                | result_columns
            )

    chunks = texts.select("row", "text").mapInArrow(
        split_into_chunks, f"{_CHUNK_SCHEMA}, text string"
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(texts.sparkSession), "row", "start"
    )
    return repartitioned.mapInArrow(
        encode,
        f"{_CHUNK_SCHEMA}, tokens bigint, head map<bigint, bigint>, tail map<bigint, bigint>",
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum each document's token counts between merge points and flag whether every overlap has a shared unit."""
    next_head = F.lead("head").over(Window.partitionBy("row").orderBy("start"))
    with_merge_points = chunks.withColumn("next_head", next_head).withColumn(
        "shared",
        F.expr("array_min(array_intersect(map_keys(tail), map_keys(next_head)))"),
    )
    return with_merge_points.groupBy("row").agg(
        F.expr("sum(if(last, tokens, tail[shared] - next_head[shared])) AS n_tokens"),
        F.expr("count(*) AS n_chunks"),
        F.expr("bool_and(last OR shared IS NOT NULL) AS aligned"),
    )
