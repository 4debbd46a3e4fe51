"""Tokenisation of whole corpora with a ``tokenizers`` file that drops white space.

Such a tokenizer treats the stretches between white space on their own, so each different stretch is
encoded once and its ids are looked up from then on. Word frequencies being what they are, almost all
of a corpus is look-ups. Worker processes keep the tokenizer and what it has encoded between tasks.

Rare stretches are mostly known words with other signs or capitals. If the tokenizer lower-cases text
and encodes words, digits and signs apart, plain Latin stretches are put together from such parts.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
#: Different stretches that a worker remembers, about 200 bytes each.
REMEMBERED = 1_200_000

#: Stretches that :data:`_PARTS` can cut: no composed or rare characters, and no ``<`` of added tokens.
_PLAIN = re.compile(r"[!-;=-~À-ÖØ-öø-ÿ]+")
#: What the tokenizer encodes apart in a plain stretch in lower case.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^0-9a-zß-öø-ÿ]+")
_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
}
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": _SPLIT}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default that in the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def share_tokenizer(context: SparkContext, path: str) -> Broadcast:
    """Send a tokenizer's file (a few megabytes) to the workers, for :func:`encoder`."""
    with open(path, encoding="utf-8") as file:
        return context.broadcast({"model": file.read()})


def _cuts_as_here(tokenizer: dict) -> bool:
    """Whether a tokenizer's file says that it treats plain stretches as :data:`_PARTS` does."""
    steps = tokenizer["normalizer"], tokenizer["pre_tokenizer"]
    return steps == (_NORMALIZER, _PRE_TOKENIZER) and all("<" in token["content"] for token in tokenizer["added_tokens"])


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encoder(held: dict, remembered: int = REMEMBERED) -> Callable[[pa.Array], pa.Array]:
    """A function from texts (NULL: empty) to their token ids as little-endian unsigned 32-bit numbers.

    ``held`` is the value of :func:`share_tokenizer`; the encoder and what it learns stay there.
    Beyond ``remembered`` stretches it forgets those not met lately, which costs time but changes no ids.
    """
    if "encode" in held:
        return held["encode"]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
    tokenizer, in_parts = Tokenizer.from_str(held["model"]), _cuts_as_here(json.loads(held["model"]))
    model = tokenizer.model
    known, earlier = {}, {}  # the later and the earlier half of what is remembered

    def learn(stretches: list[str]) -> None:
        whole, cut = [], {}
        for stretch in stretches:
            if stretch in known:
                continue
            if stretch in earlier:
                known[stretch] = earlier.pop(stretch)
            elif in_parts and _PLAIN.fullmatch(stretch):
                cut[stretch] = _PARTS.findall(stretch.lower())
            else:
                whole.append(stretch)
        for part in set(chain.from_iterable(cut.values())).difference(known):
            if part in earlier:
                known[part] = earlier.pop(part)
            elif part.isascii():  # needs no more than the model, which is several times faster alone
                known[part] = _packed([token.id for token in model.tokenize(part)])
            else:
                whole.append(part)
        for at in range(0, len(whole), 10_000):
            some = whole[at : at + 10_000]
            found = tokenizer.encode_batch_fast(some, add_special_tokens=False)
            known.update((stretch, _packed(x.ids)) for stretch, x in zip(some, found))
        known.update((stretch, b"".join([known[part] for part in parts])) for stretch, parts in cut.items())

    def encode(texts: pa.Array) -> pa.Array:
        nonlocal known, earlier
        if len(known) > remembered // 2:
            known, earlier = {}, known
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = split.flatten().dictionary_encode()  # so that Python sees each stretch once
        stretches = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        learn(stretches)
        ids = pa.array([known[stretch] for stretch in stretches], pa.large_binary()).take(coded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), pa.scalar(b"", pa.large_binary()))

    held["encode"] = encode
    return encode
