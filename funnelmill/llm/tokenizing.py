"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from funnelmill.llm.arrays import Words, binary_array, concat_ranges, split_batches

_SLICE_BYTES = 2**22
_MAX_CACHE_BYTES = 2**26

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = ".,;:!?#$%&*"
_PROBE_TEXT = "Größe,  déjà\nvu!? It's (4.2) ÑANDÚ."


@dataclass(frozen=True)
class TokenizedCorpus:
    """Rows of ``doc_id`` and ``ids``, a binary column of packed ``id_type`` token ids below ``vocabulary_size``."""

    rows: DataFrame
    id_type: str
    vocabulary_size: int


class _TextEncoder:
    """Encodes each text with a single tokenizer call."""

    def __init__(self, tokenizer: Tokenizer, id_type: str):
        self._tokenizer = tokenizer
        self._id_type = id_type
        tokenizer.no_truncation()
        tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        id_lists = [self.ids_of(text) for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(id_lists), self._id_type), np.fromiter(
            map(len, id_lists), np.int64
        )

    def ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class _CachedWordEncoder(_TextEncoder):
    """Encodes each distinct word once and stores its token ids in a size-bounded cache.

    A tokenizer spends most of its time on normalisation and pre-tokenization. A run of Latin letters needs no splitting
    and can be normalised letter by letter, so it is passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer, id_type: str):
        super().__init__(tokenizer, id_type)
        self._for_model = [
            self._prepared(chr(code)) if chr(code) in _LATIN_LETTERS else None
            for code in range(0x100)
        ]
        self._forget()

    def _prepared(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._offsets = np.empty(0, self._id_type), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if (
            self._words.nbytes + self._ids.nbytes + self._offsets.nbytes
            > _MAX_CACHE_BYTES
        ):
            self._forget()
        words = Words.of(texts)
        cache_indices = self._remember(words.distinct.cast(pa.string()))
        return _gather_token_ids(
            words,
            self._ids,
            self._offsets[cache_indices],
            self._offsets[cache_indices + 1],
        )

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every word."""
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids, sizes = self._encode_words(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids, self._offsets = np.append(self._ids, ids), np.append(
            self._offsets, len(self._ids) + sizes.cumsum()
        )
        return cache_indices

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        letters = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
        punctuation = pc.utf8_ltrim(words, _LATIN_LETTERS)
        is_splittable = pc.equal(
            pc.binary_join_element_wise(letters, punctuation, ""), words
        )
        parts = Words.of(
            pc.if_else(
                is_splittable,
                pc.binary_join_element_wise(letters, punctuation, " "),
                words,
            )
        )
        latin_mask = pc.equal(pc.utf8_ltrim(parts.distinct, _LATIN_LETTERS), "")
        split = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for part, is_latin in zip(
            np.asarray(parts.distinct).tolist(), np.asarray(latin_mask).tolist()
        ):
            ids += (
                [token.id for token in split(part.translate(self._for_model))]
                if is_latin
                else self.ids_of(part)
            )
            offsets.append(len(ids))
        offsets = np.array(offsets)
        return _gather_token_ids(
            parts, np.array(ids, self._id_type), offsets[:-1], offsets[1:]
        )


def _gather_token_ids(
    words: Words, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the token count per text, given each distinct word's slice of ``ids``."""
    sizes = (ends - starts)[words.codes]
    return ids[concat_ranges(starts[words.codes], sizes)], words.total(sizes)


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, by_word: bool = False
) -> TokenizedCorpus:
    """Encode each text without truncation or special tokens, and append ``end_id``. Null text is treated as empty.

    The tokenizer file is read on the driver and broadcast to the executors. ``by_word`` enables a per-word cache and is
    many times faster. It produces the same ids if the tokenizer drops whitespace and splits letters from punctuation.
    A ``ValueError`` is raised if the ids differ on a probe text.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder_cls = _CachedWordEncoder if by_word else _TextEncoder
    vocabulary_size = max(end_id, *tokenizer.get_vocab().values()) + 1
    id_type = "<u2" if vocabulary_size <= 2**16 else "<u4"
    probe_encoder = encoder_cls(tokenizer, id_type)
    if probe_encoder.encode(pa.array([_PROBE_TEXT]))[
        0
    ].tolist() != probe_encoder.ids_of(_PROBE_TEXT):
        raise ValueError(f"{tokenizer_path} cannot encode word by word")
    # Python workers reuse broadcast values across tasks, so an encoder stored in one keeps its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = encoder_cls(
                Tokenizer.from_str(worker_state["definition"]), id_type
            )
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            ids, sizes = worker_state["encoder"].encode(batch["text"])
            terminated_ids = binary_array(
                np.insert(ids, sizes.cumsum(), end_id), sizes + 1
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": terminated_ids})

    text = make_valid_utf8(coalesce("text", lit("")))
    texts = docs.select(col("doc_id").cast("bigint"), text.alias("text"))
    tokenized_docs = texts.mapInArrow(encode_batches, "doc_id bigint, ids binary")
    return TokenizedCorpus(tokenized_docs, id_type, vocabulary_size)
