"""Token ids of words, with what each task has already encoded remembered.

A ``tokenizers`` file may lower-case, normalise and split text, but none of
the supported ones joins a token across ASCII white space. Text is therefore
encoded word by word, and repeated words once. Words of plain letters go
straight to the file's merge rules; all others through its whole chain.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from array import array

from feedlake.llm.batches import Memo

# Between a plain letter or digit and one of these marks, tokens always part.
_GLUED = re.compile(rb"(?<=[a-z0-9])(?=[.,!?:;])")


def words_of(text: bytes) -> list[bytes]:
    """The pieces of a UTF-8 text that :func:`word_encoder` encodes one by one."""
    if b"<|" in text:  # a special token's text must reach the tokenizer whole and as written
        return text.split()
    return _GLUED.sub(b" ", text.lower()).split()


@functools.cache
def load_tokenizer(path: str):
    """The tokenizer of a JSON file; each Python process loads it once."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@functools.cache
def _byte_letters() -> list[str]:
    """The character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves, the others for the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@functools.cache
def word_encoder(path: str) -> Memo:
    """Maps a word from :func:`words_of` to its ids as 32-bit integers.

    For tokenizers that drop white space; see :func:`drops_white_space`.
    """
    tokenizer = load_tokenizer(path)
    letters, merge = _byte_letters(), tokenizer.model.tokenize

    def encode(word: bytes) -> bytes:
        text = word.decode()
        if text.isalpha():
            if text.isascii():
                if text.islower():
                    return array("I", [t.id for t in merge(text)]).tobytes()
            elif text == text.lower() and unicodedata.is_normalized("NFC", text):
                return array("I", [t.id for t in merge("".join([letters[b] for b in word]))]).tobytes()
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    return Memo(encode, 400_000)


def drops_white_space(path: str) -> bool:
    """Whether the tokenizer lower-cases and gives no tokens for white space, as word encoding needs."""
    encode = lambda text: load_tokenizer(path).encode(text, add_special_tokens=False).ids
    return encode("Ab. \n\t c") == encode("ab.") + encode("c") and not encode(" \n")
