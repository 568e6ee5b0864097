"""Token counts of whole texts, by the tokenizer stored in a file.

The counts equal those of encoding each whole text without begin, end or
added special tokens, truncation or padding.  Encoding runs in Arrow functions
that return only lengths:

* A text is split at ASCII white space.  This is a safe boundary for a
  tokenizer whose normaliser and pre-tokeniser never join characters across
  white space and drop the white space itself; ``splits_at_blanks`` checks the
  tokenizer file for that.  For any other tokenizer whole texts are encoded.
* Pieces are gathered from several texts until a batch holds a set number of
  bytes, so that one batch costs about as much as the next, and a piece that
  was counted before is not encoded again.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 20
REMEMBERED_PIECES = 1_000_000
_BLANK = re.compile(rb"[ \t-\r]")


def splits_at_blanks(path: str) -> bool:
    """Whether the tokenizer in ``path`` encodes white-space separated pieces independently.

    True for a ``tokenizers`` file whose pre-tokeniser first keeps only the
    matches of a pattern that never matches white space, and whose special
    strings hold none.
    """
    if not path.endswith(".json"):
        return False
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    first = steps[0]
    pattern = (first.get("pattern") or {}).get("Regex", " ")
    kept_only = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert")
    normalizers = (spec.get("normalizer") or {}).get("normalizers") or []
    plain = all(n.get("type") in ("NFC", "Lowercase")
                or n.get("type") == "Replace" and n.get("pattern") == {"Regex": "\\s+"}
                and n.get("content") == " " for n in normalizers)
    no_blank = " " not in pattern and "\\s" not in pattern.replace("[^\\s", "") and "." not in pattern
    specials = spec.get("added_tokens") or []
    return bool(kept_only and plain and no_blank and not spec.get("post_processor")
                and not any(t["lstrip"] or t["rstrip"] or t["single_word"]
                            or any(c.isspace() for c in t["content"]) for t in specials))


def length_function(path: str) -> Callable[[list[str]], list[int]]:
    """A function from texts to their token counts, by the library for the file's kind."""
    if path.endswith(".json"):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e) for e in
                              tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    raise ValueError(f"unknown kind of tokenizer file: {path}")


def _batches(items: Iterable[str], limit: int) -> Iterator[list[str]]:
    """Consecutive items in lists of about ``limit`` characters."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += len(item) + 8
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _parts(text: bytes, limit: int) -> Iterator[bytes]:
    """Cut a long text at blanks into parts of about ``limit`` bytes."""
    at = 0
    while len(text) - at > limit:
        blank = _BLANK.search(text, at + limit)
        if not blank:
            break
        yield text[at:blank.start()]
        at = blank.end()
    yield text[at:]


class _Known(dict):
    """Token counts of known pieces; looking up others gives 0 and notes them in ``missed``."""

    def __init__(self):
        super().__init__()
        self.missed: list[bytes] = []

    def __missing__(self, piece: bytes) -> int:
        self.missed.append(piece)
        return 0


class PieceCounter:
    """Token counts of texts as sums over their white-space separated pieces."""

    def __init__(self, lengths: Callable[[list[str]], list[int]]):
        self.lengths = lengths
        self.known = _Known()

    def __call__(self, texts: list[str | None]) -> list[int]:
        counts = []
        for batch in _batches((t or "" for t in texts), BATCH_BYTES):
            if len(batch) == 1:
                counts.append(sum(self._count([p])[0] for p in _parts(batch[0].encode(), BATCH_BYTES)))
            else:
                counts += self._count([t.encode() for t in batch])
        return counts

    def _count(self, texts: list[bytes]) -> list[int]:
        if len(self.known) > REMEMBERED_PIECES:
            self.known = _Known()
        look, missed = self.known.__getitem__, self.known.missed
        counts, ends = [], []
        for text in texts:      # bytes split at the six ASCII blanks
            counts.append(sum(map(look, text.split())))
            ends.append(len(missed))
        if missed:
            for batch in _batches((p.decode() for p in set(missed)), BATCH_BYTES):
                self.known.update(zip((p.encode() for p in batch), self.lengths(batch)))
            for i, (start, end) in enumerate(zip([0, *ends], ends)):
                counts[i] += sum(map(look, missed[start:end]))
            missed.clear()
        return counts


@lru_cache(maxsize=2)
def _counter(path: str, split: bool) -> Callable[[list[str | None]], list[int]]:
    """Counts tokens of texts by the tokenizer in ``path``.

    One counter serves all tasks of a worker process, so that the pieces it knows
    are not encoded again by the next task.
    """
    encode = length_function(path)
    if split:
        return PieceCounter(encode)
    return lambda texts: [n for batch in _batches((t or "" for t in texts), BATCH_BYTES) for n in encode(batch)]


def count_tokens(documents: DataFrame, tokenizer_path: str, text: str = "text",
                 column: str = "n_tokens") -> DataFrame:
    """Add the token count of ``text`` as a long column; all other columns stay.

    A missing or empty text has 0 tokens.  The driver reads the tokenizer file
    and ships it to the executors, so ``tokenizer_path`` need not exist there.
    An existing column called ``column`` is replaced.
    """
    name = os.path.basename(tokenizer_path)
    split = splits_at_blanks(tokenizer_path)
    documents.sparkSession.sparkContext.addFile(tokenizer_path)

    def lengths(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = _counter(SparkFiles.get(name), split)
        for texts in columns:
            yield pa.array(count(texts.to_pylist()), type=pa.int64())

    return documents.withColumn(column, F.arrow_udf(lengths, "long")(F.col(text)))
