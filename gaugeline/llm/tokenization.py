"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library.

Token ids are passed between operators as packed little-endian unsigned 32-bit integers.
"""

import hashlib
import json
import os
import sys
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gaugeline.llm.kernels.arrays import Ragged, chunks, lengths_to_offsets

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 8 << 20
_LEXICON_BYTES = 64 << 20
# The Latin, Greek and Cyrillic alphabets lie below this code point.
_ALPHABETS_END = 0x500
# Pre-tokenizer used by tokenizers with end-of-word markers. Its output never contains whitespace.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_SPLITS_AT_SPACES = (_WORD_SPLIT, {"type": "Whitespace"}, {"type": "WhitespaceSplit"})
_LOCAL_NORMALIZERS = (
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    *({"type": name} for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
)


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer's JSON ``definition``, serialized to each task, and its end-of-document token id.

    With ``plain_specials``, special token strings in the input are encoded as ordinary text.
    """

    definition: str
    end_id: int
    plain_specials: bool = False

    @classmethod
    def from_file(
        cls,
        name: str,
        end_id: int,
        folder: str | None = None,
        plain_specials: bool = False,
    ) -> "TextEncoder":
        """Load the tokenizer file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id, plain_specials)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
        """Yield batch slices with the untruncated token ids of their ``text``. Runs inside a task."""
        lexicon = self._lexicon()
        for batch in chunks(batches, "text", _CHUNK_BYTES):
            ids, offsets = lexicon.encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], self.end_id)
            yield batch, Ragged(terminated_ids, offsets + np.arange(len(offsets)))

    def _lexicon(self) -> "_Lexicon":
        # This module is shipped again with each task, so its globals can't cache state across tasks.
        worker = sys.modules.setdefault(
            "gaugeline_worker", ModuleType("gaugeline_worker")
        )
        key = hashlib.sha256(self.definition.encode()).digest(), self.plain_specials
        if getattr(worker, "key", None) != key:
            worker.lexicon, worker.key = (
                _Lexicon(self.definition, self.plain_specials),
                key,
            )
        return worker.lexicon


class _Lexicon:
    """A tokenizer with a bounded cache of token ids per word, which avoids most tokenizer calls.

    The cache is used only for tokenizers known to encode each word independently of its context.
    """

    def __init__(self, definition: str, plain_specials: bool):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain_specials
        self.by_word = _encodes_words_independently(json.loads(definition))
        self.spelling = _normalized_letter_map(self.tokenizer) if self.by_word else {}
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        if not self.by_word:
            return _as_ragged(map(self._ids, texts.to_pylist()))
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        return Ragged(
            ids.values,
            ids.offsets[lengths_to_offsets(words.value_lengths().to_numpy())],
        )

    def _forget(self) -> None:
        self.known = pa.array([], pa.string()), _as_ragged([])

    def _look_up(self, words: pa.Array) -> Ragged:
        cached_words, ids = self.known
        word_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(cached_words) + np.arange(len(misses))
        new_words = words.take(misses)
        parts = ids, _as_ragged(self._ids_of_words(new_words.to_pylist()))
        lengths = np.concatenate([part.lengths for part in parts])
        ids = Ragged(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )
        self.known = pa.concat_arrays([cached_words, new_words]), ids
        if (
            sum(part.nbytes for part in (cached_words, new_words, *ids))
            > _LEXICON_BYTES
        ):
            self._forget()
        return ids.take(cache_indices)

    def _ids_of_words(self, words: list[str]) -> Iterator[list[int]]:
        """Yield the token ids of each word.

        As a fast path, alphabetic words with an optional trailing period or comma are passed
        directly to the tokenizer model.
        """
        tokenize = self.tokenizer.model.tokenize
        letters = set(map(chr, self.spelling))
        suffix_ids = {"": [], ".": self._ids("."), ",": self._ids(",")}
        for word in words:
            stem, suffix = (
                (word[:-1], word[-1:]) if word[-1:] in suffix_ids else (word, "")
            )
            if stem and letters.issuperset(stem):
                yield [
                    token.id for token in tokenize(stem.translate(self.spelling))
                ] + suffix_ids[suffix]
            else:
                yield self._ids(word)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _as_ragged(rows: Iterable[list[int]]) -> Ragged:
    ids, offsets = array("I"), [0]
    for row in rows:
        ids.extend(row)
        offsets.append(len(ids))
    return Ragged(np.array(ids, ID_TYPE), np.array(offsets))


def _normalized_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter's code point to its normalized, pre-tokenized form.

    Returns an empty dict if translating a word letter by letter would not reproduce the model input.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    letter_pieces = {
        cp: pre_tokenize(chr(cp)) for cp in range(_ALPHABETS_END) if chr(cp).isalpha()
    }
    letter_map = {
        cp: pieces[0] for cp, pieces in letter_pieces.items() if len(pieces) == 1
    }
    word = "".join(map(chr, letter_map))
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if any(set(token) <= set(f"{word}.,") for token in added_tokens):
        return {}
    checks = (
        pre_tokenize(word + suffix)
        == [word.translate(letter_map), *pre_tokenize(suffix)]
        for suffix in ".,"
    )
    return letter_map if all(checks) else {}


def _encodes_words_independently(definition: dict) -> bool:
    def get_steps(component: dict | None, field: str) -> list[dict]:
        return component.get(field, [component]) if component else []

    pre_tokenizers = get_steps(definition["pre_tokenizer"], "pretokenizers")
    normalizers = get_steps(definition["normalizer"], "normalizers")
    return (
        any(step in _SPLITS_AT_SPACES for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and all(
            t["content"].split() == [t["content"]] for t in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )
