"""Token counts of whole texts with a public tokenizer."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from gridcast.llm.word_hashing import slices

# Distinct pieces whose encoding a worker remembers; then it starts afresh.
REMEMBERED = 1_500_000
# A piece is white space and the non-space characters after it.  A run of plain letters ends before common
# punctuation: the pre-tokenizers of the supported vocabularies always cut there, and always before white space.
_LETTERS = r"[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[.,!$&%#*|])"
# White space as the tokenizers see it: unlike Python's, without the separators 1C to 1F.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_PIECE = re.compile(rf"{_SPACE}*{_LETTERS}|{_SPACE}*{_OTHER}+|{_SPACE}+")
_PIECE_WITHOUT_SPACE = re.compile(rf"{_LETTERS}|{_OTHER}+")


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces.

    Texts are cut only where the tokenizer itself always cuts, so the pieces'
    tokens joined are those of the whole text.  ``keep`` says what to remember
    of the token ids of a piece.  ``spaces_matter`` is false for a vocabulary
    that drops white space and lower-cases.
    """

    def __init__(self, tokenizer_json: str, keep: Callable[[list[int]], object], spaces_matter: bool = True) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._keep, self._spaces_matter, self._known = keep, spaces_matter, {}

    def _pieces(self, text: str) -> list[str]:
        if self._spaces_matter:
            return _PIECE.findall(text)
        # Folding case early makes fewer distinct pieces.  It is left to the tokenizer where letters could combine
        # with marks after them, and where a special token might come into being.
        if "<|" not in text and (text.isascii() or max(text) < "Ā"):
            text = text.lower()
        return _PIECE_WITHOUT_SPACE.findall(text)

    def encode(self, texts: list[str]) -> list[list]:
        """For each text, what is kept of each of its pieces."""
        pieces = [self._pieces(t) for t in texts]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = {p for each in pieces for p in each} - self._known.keys()
        if not self._spaces_matter:
            # Normalizing and pre-tokenizing leave plain lower-case letters as they are: the model alone gives their tokens.
            model, plain = self._tokenizer.model, [p for p in new if p.isascii() and p.isalpha() and p.islower()]
            self._known.update((p, self._keep([token.id for token in model.tokenize(p)])) for p in plain)
            new.difference_update(plain)
        new = list(new)
        for i in range(0, len(new), 4096):
            part = new[i : i + 4096]
            for piece, encoding in zip(part, self._tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self._known[piece] = self._keep(encoding.ids)
        return [list(map(self._known.__getitem__, each)) for each in pieces]


_encoders: dict[tuple, PieceEncoder] = {}


def worker_encoder(tokenizer_json: str, keep: Callable[[list[int]], object], spaces_matter: bool = True) -> PieceEncoder:
    """The encoder of this Python worker, kept from task to task."""
    key = (hash(tokenizer_json), keep.__name__, spaces_matter)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(tokenizer_json, keep, spaces_matter)
    return _encoders[key]


def read_tokenizer(path: str) -> str:
    """Text of a tokenizer file; it travels with the tasks, so only Spark's driver needs the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, tokenizer_file: str, max_tokens: int = 512) -> DataFrame:
    """Returns ``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs`` (``doc_id, text``).

    ``n_bytes`` is the UTF-8 length and ``over_limit`` says whether the text
    has more than ``max_tokens`` tokens.  Null and empty texts have none.
    Repeated rows and null ids are counted like any row.  Texts are encoded in
    batches of about equal bytes; only lengths leave the worker.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary.value, len)
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").fill_null("")
                tokens = [sum(lengths) for lengths in encoder.encode(texts.to_pylist())]
                n_bytes = [len(t) for t in texts.cast(pa.large_binary()).to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "n_bytes": pa.array(n_bytes, pa.int64()),
                    "n_tokens": pa.array(tokens, pa.int64()),
                    "over_limit": pa.array([n > max_tokens for n in tokens], pa.bool_()),
                })

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
