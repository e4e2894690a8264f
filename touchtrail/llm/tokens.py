"""Encode text as token ids using a ``tokenizers`` definition file."""

import json
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern for byte-level BPE. Whitespace is matched 1,000 characters at a time so
# that long runs cannot overflow the regex engine's stack.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
    r"|(?:\s{1000}(?=\s\s))*+\s+(?!\S)|\s"
)


def read_tokenizer(path: str) -> dict:
    """Read a ``tokenizers`` JSON file into the config that ``build_encoder`` expects.

    Only the calling process needs access to the file. A plain byte-level vocabulary is converted to
    ranks for tiktoken, which produces the same ids three to four times as fast. Any other
    vocabulary falls back to ``tokenizers``.
    """
    text = Path(path).read_text(encoding="utf-8")
    definition = json.loads(text)
    if not _is_plain_byte_level(definition):
        return {"definition": text}
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = {
        0x100 + n: code
        for n, code in enumerate(sorted(set(range(256)) - set(printable_bytes)))
    }
    special_tokens = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in definition["model"]["vocab"].items()
        if token not in special_tokens
    }
    return {"mergeable_ranks": ranks, "special_tokens": special_tokens}


def build_encoder(config: dict) -> Callable[[str], np.ndarray]:
    """Return a function that encodes a full text as token ids.

    No special tokens are added, but any that appear literally in the text are recognized.
    """
    if "definition" not in config:
        encoding = tiktoken.Encoding(
            "byte-level", pat_str=_BYTE_LEVEL_SPLIT_PATTERN, **config
        )
        return partial(encoding.encode_to_numpy, allowed_special="all")
    tokenizer = Tokenizer.from_str(config["definition"])
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
    )


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer applies only byte-level BPE merges, in token id order."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in definition["added_tokens"]
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        merged_ids == sorted(set(merged_ids))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
