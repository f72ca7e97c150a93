"""Token ids of texts for byte-level BPE vocabularies."""

from __future__ import annotations

import json
import os
from array import array
from functools import cache

#: How byte-level tokenizers cut a text before they merge bytes.
_CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Byte-level vocabularies write each byte as one character: visible Latin-1 characters
#: stand for themselves, all other bytes for the characters from U+0100 on, in order.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = {chr(b): b for b in _VISIBLE} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class ByteLevelIds:
    """The ids that a ``tokenizers`` file gives a text, without special tokens around it.

    Where the vocabulary allows it, ``tiktoken`` merges the bytes: it takes half the time
    and gives the same ids. It needs plain byte-level cuts and merged tokens numbered in the
    order of their merges. A text that holds a special token goes to ``tokenizers``.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.fast = _merger(spec, self.special)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.fast is None or any(s in text for s in self.special):
            found = self.whole.encode(text, add_special_tokens=False).ids
        else:
            found = self.fast.encode_ordinary(text)
        return array("I", found).tobytes()


def _merger(spec: dict, special: list[str]):
    """A ``tiktoken`` encoding of the same vocabulary, or None where its ids could differ."""
    import tiktoken

    model, cuts = spec["model"], spec["pre_tokenizer"] or {}
    vocabulary = {w: i for w, i in model.get("vocab", {}).items() if w not in special} if model["type"] == "BPE" else {}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model.get("merges", [])]
    numbers = [vocabulary.get(w, -1) for w in merged]
    plain = cuts.get("type") == "ByteLevel" and cuts.get("use_regex", True) and not cuts.get("add_prefix_space")
    plain = plain and not spec["normalizer"] and not spec["post_processor"] and not model.get("ignore_merges")
    if not plain or numbers != sorted(set(numbers)) or len(vocabulary) != len(merged) + 256 or not set("".join(vocabulary)) <= set(_BYTES):
        return None
    ranks = {bytes(map(_BYTES.__getitem__, w)): i for w, i in vocabulary.items()}
    return tiktoken.Encoding("byte level", pat_str=_CUTS, mergeable_ranks=ranks, special_tokens={})


@cache
def encoder(path: str) -> ByteLevelIds:
    """One encoder for each Python worker."""
    return ByteLevelIds(path)
