"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A huge text is encoded chunk by chunk.  Neighbouring chunks overlap, and the
token lists are spliced at a boundary that both share and that is proven
stable: it lies before a space that follows a non-space, and no entry of the
vocabulary holds a space after another character, so no merge can reach
across it.  When an overlap holds no such boundary it is widened, in the end
to the whole text, so counts always equal those of encoding the text at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ingestwatch.llm.common import documents, map_texts

#: Texts beyond this many bytes are encoded in chunks of this size.
CHUNK = 32_768
OVERLAP = 512
TOKEN_LIMIT = 4096
SPACE = "▁"  # how sentencepiece writes a space inside a piece


def has_stable_spaces(model) -> bool:
    """Whether no vocabulary entry holds a space after a non-space character."""
    return not any(SPACE in model.id_to_piece(i).lstrip(SPACE)
                   for i in range(model.get_piece_size()))


def _spans(model, data: bytes, start: int, end: int) -> list[tuple[int, int]]:
    """(byte position, token id) of each token of ``data[start:end]``; a letter cut at the end is left out."""
    pieces = model.encode(data[start:end].decode("utf-8", "ignore"), return_type="proto").pieces
    return [(start + p.begin, p.id) for p in pieces]


def encode_long(model, text: str, chunk: int = CHUNK, overlap: int = OVERLAP,
                stable: bool | None = None) -> list[int]:
    """Token ids of ``text``, equal to ``model.encode(text)``, made from chunks of ``chunk`` bytes."""
    data, space = text.encode(), ord(" ")
    if stable is None:
        stable = has_stable_spaces(model)
    if not stable or len(data) <= chunk or SPACE in text:
        return model.encode(text, num_threads=1)
    ids: list[int] = []
    start, size, done = 0, chunk, 0
    current = _spans(model, data, 0, size)
    while start + size < len(data):
        end, width, splice = start + size, overlap, None
        while splice is None and width < size:
            # The next chunk begins after a space: the model puts that space before it by itself.
            begin = data.find(b" ", end - width, end) + 1
            if begin > start + 1:
                following = _spans(model, data, begin, begin + chunk)
                shared = {at for at, _ in following if begin < at < end}
                splice = next((at for at, _ in reversed(current) if at in shared and at > done
                               and data[at] == space and data[at - 1] != space), None)
            width *= 2
        if splice is None:
            size *= 2
            current = _spans(model, data, start, start + size)
            continue
        ids += [token for at, token in current if done <= at < splice]
        start, size, current, done = begin, chunk, following, splice
    return ids + [token for at, token in current if at >= done]


def token_counts(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of each text: (doc_id, n_bytes, n_tokens, over_limit).

    A null text counts as empty: no bytes, no tokens.  Repeated rows give
    repeated results, a null doc_id stays null, further columns are ignored.
    """
    def make():
        import pandas as pd
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        stable = has_stable_spaces(model)

        def count(batch):
            short = batch["n_bytes"] <= CHUNK
            counts = pd.Series(0, batch.index, "int64")
            counts[short] = [len(x) for x in model.encode(batch["text"][short].tolist(), num_threads=1)]
            counts[~short] = [len(encode_long(model, x, stable=stable)) for x in batch["text"][~short]]
            return pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": counts})

        return count

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = map_texts(rows, make, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents under the 32,000-piece vocabulary in ``TOKENIZER_DIR``."""
    return token_counts(documents(spark, folder),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
