"""Token ids of texts, from a ``tokenizers`` file."""

import json
import os
from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from orecart.llm import arrays

MAX_REMEMBERED_BYTES = 16 << 20
_BYTES_PER_CALL = 1 << 16

# How the ByteLevel pre-tokenizer splits text, and the bytes that stand for themselves in its vocabulary.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encoder_factory(definition: str) -> Callable[[], "Encoder"]:
    """What a task calls to get an encoder that gives the ids of ``encode(text, add_special_tokens=False)``."""
    parsed = json.loads(definition)
    if not _is_plain_byte_level(parsed):
        return partial(Encoder, definition)
    added = {token["content"]: token["id"] for token in parsed["added_tokens"]}
    hidden = dict(enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), 256))
    tokens = parsed["model"]["vocab"].items()
    ranks = {
        token.translate(hidden).encode("latin-1"): rank
        for token, rank in tokens
        if token not in added
    }
    return partial(ByteLevelEncoder, ranks, added)


class Encoder:
    """Any tokenizer, without its truncation and padding."""

    def __init__(self, definition: str):
        # A task has one core, so the tokenizer's own threads would only get in the way of other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and their offsets."""
        ids, lengths = [np.empty(0, np.uint32)], []
        for part in arrays.slice_by_cost(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            encoded = self._id_lists(
                texts[part].to_numpy(zero_copy_only=False).tolist()
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            lengths.extend(map(len, encoded))
        return np.concatenate(ids), arrays.lengths_to_offsets(lengths)

    def _id_lists(self, texts: Sequence[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class ByteLevelEncoder(Encoder):
    """A plain byte-level tokenizer, whose merges ``tiktoken`` applies several times as fast.

    No token of it runs from a visible character into a space. So texts are cut at such places, and a word that the
    task has met before is not encoded again.
    """

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int]):
        self._merger = tiktoken.Encoding(
            "", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=added
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        data, offsets = arrays.to_bytes_and_offsets(texts)
        bounds = np.sort(np.concatenate((offsets, _spaces_after_words(data))))
        coded = pc.dictionary_encode(
            pa.concat_arrays(
                [self._words, arrays.to_binary_array(data, bounds).view(pa.string())]
            )
        )
        known, self._words = len(self._words), coded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, arrays.to_list_array(*super().encode(self._words[known:]))]
        )
        ids = self._ids.take(coded.indices[known:])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(bounds, offsets)
        ].astype(np.int64)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _id_lists(self, texts: Sequence[str]) -> list[list[int]]:
        joined = "".join(texts)
        if any(token in joined for token in self._merger.special_tokens_set):
            return [self._merger.encode(text, allowed_special="all") for text in texts]
        return list(map(self._merger.encode_ordinary, texts))


def _is_plain_byte_level(definition: dict) -> bool:
    """Whether text is split by ``_BYTE_LEVEL_SPLIT`` alone, and all but single bytes are merged in order of id."""
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added = definition["added_tokens"]
    plain = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    if (
        definition["normalizer"]
        or not plain.items() <= splitter.items()
        or model.get("type") != "BPE"
    ):
        return False
    if any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    ):
        return False
    if any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or " " in token["content"]
        for token in added
    ):
        return False
    learned = sorted(
        model["vocab"].keys() - {token["content"] for token in added},
        key=model["vocab"].get,
    )
    return learned[256:] == [
        "".join(merge).replace(" ", "") for merge in model["merges"]
    ]


def _spaces_after_words(data: np.ndarray) -> np.ndarray:
    """The spaces that follow a visible ASCII character or one from U+00C0 to U+07FF, none of which is white space."""
    spaces = np.flatnonzero(data[2:] == 0x20) + 2
    last, lead = data[spaces - 1], data[spaces - 2]
    return spaces[((last > 0x20) & (last < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))]
