"""Encode texts with a ``tokenizers`` file, each distinct chunk once.

Both supported vocabularies split a text at white space before they merge
bytes, so the ids of a text are the ids of its chunks, joined. A worker keeps
the ids of chunks it has seen and asks the library only for new ones. Special tokens
that a text names may reach across chunks, so the library gets such a text whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: Unicode white space, as the tokenizers' own split patterns see it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A plain word up to an ASCII mark or white space; no token reaches across its end.
WORD = f"[a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]++(?=[!-@\\[-`{{-~{SPACE}]|$)"
#: Chunks of a vocabulary that drops white space and case, and of one that keeps
#: both (a single space belongs to the word behind it).
CHUNKS = {
    "dropped": f"{WORD}|[^{SPACE}]+",
    "kept": f" ?{WORD}| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+",
}
#: Chunks a worker remembers before it starts afresh (about 250 MB).
MEMORY = 1_200_000


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class ChunkEncoder:
    """Turns texts into ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str, spaces: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.chunks, self.caseless = re.compile(CHUNKS[spaces]).findall, spaces == "dropped"
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if any(name in text for name in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if self.caseless:  # A-Z only, so that the tokenizer's own rules hold for the rest
            text = text.encode("utf-8").lower().decode("utf-8")
        chunks = self.chunks(text)
        new = [c for c in set(chunks) if c not in self.known]
        if new:
            if len(self.known) > MEMORY:
                self.known.clear()
                new = list(set(chunks))
            for chunk, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                self.known[chunk] = array("I", found.ids).tobytes()
        return b"".join(map(self.known.__getitem__, chunks))


@lru_cache(maxsize=2)
def chunk_encoder(definition: str, spaces: str) -> ChunkEncoder:
    """The encoder of this Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkEncoder(definition, spaces)
