"""Streaming BPE encoding and decoding for chunks of any size, with bounded state between chunks."""

import codecs
import re
import unicodedata
from array import array
from collections.abc import Iterable

import regex

from rooftally.llm.memo import BoundedCache
from rooftally.llm.vocabulary import WORD_PATTERN, Vocabulary

_WORD_REGEX = regex.compile(WORD_PATTERN)
# Matches the last character that cannot compose with an earlier one: not a mark, or a Hangul vowel or final jamo.
_LAST_STARTER = regex.compile(r"(?r)[^\p{M}\u1160-\u11FF]")
# Number of characters needed to tell whether a contraction starts at a given position.
_CONTRACTION_CHARS = 3


class Encoder:
    """Streaming encoder that emits each token id, as a native 32-bit integer, once no further input can change it.

    Three buffers carry over between chunks: raw text that may still compose or form a special token, normalised
    text not yet split into words, and the bytes of a partial word that are within the merge lookahead.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._lookahead = vocabulary.lookahead()
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._special_chars = max(map(len, special_tokens), default=1)
        self._known = BoundedCache(self._encode_whole)
        self._raw = ""
        self._unsplit = ""
        self._unmerged = b""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes. Only a long run of combining marks makes this large."""
        return len(self._raw) + len(self._unsplit) + len(self._unmerged)

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Consume `chunk` and return the ids it finalises. A `final` chunk flushes and resets the encoder."""
        *parts, tail = self._special.split(self._raw + chunk)
        encoded = [
            self._split(text, final=True)
            + _pack_ids([self._vocabulary.specials[special_token]])
            for text, special_token in zip(parts[::2], parts[1::2], strict=True)
        ]
        starter = _LAST_STARTER.search(
            tail, 0, max(len(tail) - self._special_chars + 1, 0)
        )
        split_at = len(tail) if final else starter.start() if starter else 0
        self._raw = tail[split_at:]
        return b"".join([*encoded, self._split(tail[:split_at], final)])

    def _split(self, raw: str, final: bool) -> bytes:
        """Normalise text and encode its complete words. Words never contain spaces, so inner segments are cached."""
        # Lowercasing is per character, so sigma must not take its word-final form.
        first, *segments = (
            self._unsplit + unicodedata.normalize("NFC", raw).replace("Σ", "σ").lower()
        ).split(" ")
        if not segments:
            return self._continue(first, final)
        last = segments.pop()
        encoded_segments = map(self._known.__getitem__, segments)
        return b"".join(
            [
                self._continue(first, final=True),
                *encoded_segments,
                self._continue(last, final),
            ]
        )

    def _continue(self, text: str, final: bool) -> bytes:
        """Encode text that may continue the buffered partial word and may itself end mid-word."""
        stable_end = len(text) if final else max(len(text) - _CONTRACTION_CHARS, 0)
        encoded, self._unsplit = [], ""
        for word in _WORD_REGEX.finditer(text):
            if word.end() > stable_end:
                # Buffering the last few characters of a long run is enough to preserve its character class.
                split_at = max(word.start(), word.end() - _CONTRACTION_CHARS)
                self._unsplit = text[split_at:]
                return b"".join(
                    [
                        *encoded,
                        self._merge(
                            text[word.start() : split_at].encode(), ends_word=False
                        ),
                    ]
                )
            encoded.append(
                self._merge(word[0].encode(), ends_word=True)
                if self._unmerged
                else self._known[word[0]]
            )
        return b"".join(encoded)

    def _encode_whole(self, text: str) -> bytes:
        words = _WORD_REGEX.findall(text)
        if words == [text]:
            return self._merge(text.encode(), ends_word=True)
        return b"".join(map(self._known.__getitem__, words))

    def _merge(self, data: bytes, ends_word: bool) -> bytes:
        """Apply BPE to a word's bytes in a sliding window, emitting the tokens that end before the lookahead."""
        data, start, ids = self._unmerged + data, 0, []
        stride = self._lookahead + max(self._lookahead, 1)
        while len(data) - start > stride + self._lookahead:
            stable_end = start + stride
            for token_id in self._vocabulary.tokens(
                data[start : stable_end + self._lookahead], ends_word=False
            ):
                if (
                    end := start + len(self._vocabulary.contents[token_id])
                ) > stable_end:
                    break
                ids.append(token_id)
                start = end
        self._unmerged = b"" if ends_word else data[start:]
        return _pack_ids(
            ids + self._vocabulary.tokens(data[start:], ends_word=True)
            if ends_word
            else ids
        )


class Decoder:
    """Streaming decoder from ids to text. It buffers an incomplete UTF-8 sequence and any pending space.

    By default it outputs space-separated token strings, as the tokenizers library does for a file without a
    decoder. If `readable` is set, it decodes the token bytes and inserts spaces only between words.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        def render_token(token: str, data: bytes) -> bytes:
            if not readable:
                return f"{token} ".encode()
            return (
                data + b" "
                if token.endswith(vocabulary.word_end) or token in vocabulary.specials
                else data
            )

        self._pieces = dict(
            enumerate(map(render_token, vocabulary.names, vocabulary.contents))
        )
        self._held = b""

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        """Decode `ids` and return the completed characters. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        buffer = self._held + b"".join(filter(None, map(self._pieces.get, ids)))
        text, n_consumed = codecs.utf_8_decode(
            buffer.removesuffix(b" "), "replace", final
        )
        self._held = b"" if final else buffer[n_consumed:]
        return text


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()
