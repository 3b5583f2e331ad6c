"""Token ids of whole texts, as a tokenizer file gives them."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from struct import pack

#: Stretches whose ids a worker process remembers; at that many it starts anew.
REMEMBERED = 800_000
#: Marks that, at the end of a word, are tokens of their own.
MARKS = ".,;:!?)%&$#*"


@lru_cache(maxsize=1)  # one tokenizer for all tasks of a worker process
def id_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function that gives the token ids of a text as little-endian 32-bit numbers.

    No special tokens are added; those that a text spells out are read as the
    library reads them.  Where the tokenizer drops white space, the stretches
    between spaces and line feeds are encoded alone and remembered.  Words of
    Latin letters, with or without a mark behind them, then go straight to the
    tokenizer's model.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each thread would hold memory; Spark runs the tasks
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def pieces(text: str) -> list[str]:
        plain = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(plain)] if tokenizer.pre_tokenizer else [plain]

    def as_bytes(ids: list[int]) -> bytes:
        return pack(f"<{len(ids)}I", *ids)

    def encode(text: str) -> bytes:
        return as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)

    if pieces(" a  b\nc ") != ["a", "b", "c"] or any(
            re.search(rf"[\s{re.escape(MARKS)}]", t.content) for t in tokenizer.get_added_tokens_decoder().values()):
        return encode
    forms = {ord(c): found[0] for c in map(chr, range(0x250)) if c.isalpha() and len(found := pieces(c)) == 1}
    letters = "".join(map(chr, forms))
    if pieces(f"{letters}{MARKS}") != ["".join(forms.values()), MARKS]:
        return encode
    word = re.compile(f"([{letters}]+)([{re.escape(MARKS)}]*)")
    model, known = tokenizer.model, {}

    def learn(stretch: str) -> bytes:
        parts = word.fullmatch(stretch)
        if not parts:
            found = encode(stretch)
        elif parts[2]:
            found = b"".join(known.get(p) or learn(p) for p in parts.groups())
        else:
            found = as_bytes([t.id for t in model.tokenize(stretch.translate(forms))])
        known[stretch] = found
        return found

    def ids(text: str) -> bytes:
        if len(known) > REMEMBERED:
            known.clear()
        get = known.get
        return b"".join([get(s) or learn(s) for s in text.replace("\n", " ").split(" ") if s])

    return ids
