import json
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from nightmiles.llm import tokenization

TEXT_FRAGMENTS = [
    "the",
    "The",
    "don",
    "'t",
    "'",
    "s",
    " ",
    " ",
    " ",
    "\n",
    "\n",
    "\r",
    "\t",
    ".",
    ",",
    "!",
    "7",
    "é",
    "e\u0301",
    "\u0301",
    "ΟΔΟΣ",
    "İ",
    "×",
    "\u00a0",
    "\u0085",
    "\u2003",
    "\u3000",
    "\x1c",
    "\0",
    "漢字",
    "😀",
    "<|endoftext|>",
    "<|",
    "x" * 22,
    "x" * 23,
    "y" * 60,
]


def assert_matches_reference_tokenizer(definition):
    rng = Random(6)
    encoder = tokenization.CachingEncoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    for _ in range(8):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12)))
            for _ in range(700)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert (
                token_ids[start:end].tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )
    assert encoder.encode(pa.array(["", ""]))[1].tolist() == [0, 0, 0]


def read_tokenizer_definition(name):
    return Path(tokenization.resolve_tokenizer_path(name)).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    assert_matches_reference_tokenizer(read_tokenizer_definition(name))


def test_cache_pressure_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "_CACHE_SLOTS", 16)
    monkeypatch.setattr(tokenization, "_CACHE_PIECES", 1500)
    assert_matches_reference_tokenizer(read_tokenizer_definition("byte_bpe_50k.json"))


def test_unsupported_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(read_tokenizer_definition("byte_bpe_50k.json"))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert_matches_reference_tokenizer(json.dumps(definition))
