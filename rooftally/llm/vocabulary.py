"""A byte-level BPE vocabulary and its merge rules, with end-of-word suffixes, in the tokenizers library format."""

import json
from dataclasses import dataclass
from itertools import count, pairwise, repeat
from pathlib import Path

_NO_MERGE = 2**31
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Pre-tokenizer pattern: English contractions, runs of letters, single digits, and runs of other visible characters.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


@dataclass(frozen=True)
class Vocabulary:
    """Token strings (`names`) and token bytes (`contents`) indexed by id, plus the BPE merge rules."""

    names: list[str]
    contents: list[bytes]
    word_end: str
    specials: dict[str, int]
    inner_byte_ids: list[int]
    last_byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    merged_ids: list[int]

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a tokenizer file. Raise ValueError if its text processing differs from the encoder's."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        steps = (
            (config["normalizer"] or {}).get("normalizers"),
            pre_tokenizers[0].get("pattern"),
            config["decoder"],
        )
        if model["type"] != "BPE" or steps != (
            _NORMALIZERS,
            {"Regex": WORD_PATTERN},
            None,
        ):
            raise ValueError(
                f"{path} is not a lower-casing, byte-level BPE tokenizer with word ends."
            )
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        return cls.build(
            model["vocab"], model["merges"], model["end_of_word_suffix"], special_tokens
        )

    @classmethod
    def build(
        cls,
        vocab: dict[str, int],
        merges: list[list[str]],
        word_end: str,
        special_tokens: dict[str, int],
    ) -> "Vocabulary":
        """Build a vocabulary with contiguous ids from 0. Each merge must create a new token from existing ones."""
        alphabet = byte_alphabet()
        full_vocab = vocab | special_tokens
        seen_tokens = {*alphabet, *(character + word_end for character in alphabet)}
        for left, right in merges:
            if (
                left not in seen_tokens
                or right not in seen_tokens
                or left + right in seen_tokens
            ):
                raise ValueError(
                    f"The merge of {left!r} and {right!r} is out of order, so no lookahead is safe."
                )
            seen_tokens.add(left + right)
        tokens = sorted(full_vocab, key=full_vocab.get)
        to_byte = {character: byte for byte, character in enumerate(alphabet)}

        def token_to_bytes(token: str) -> bytes:
            return (
                token.encode()
                if token in special_tokens
                else bytes(map(to_byte.get, token.removesuffix(word_end)))
            )

        return cls(
            names=tokens,
            contents=list(map(token_to_bytes, tokens)),
            word_end=word_end,
            specials=special_tokens,
            inner_byte_ids=[vocab[character] for character in alphabet],
            last_byte_ids=[vocab[character + word_end] for character in alphabet],
            ranks={
                (vocab[left], vocab[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            merged_ids=[vocab[left + right] for left, right in merges],
        )

    def lookahead(self) -> int:
        """Return the number of bytes that must follow a token before further input can no longer change it.

        A merge propagates the dependency on unseen input from its right token to its left token, and so to that
        token's bytes. Only later merges can propagate it further, so a single pass over the merge list finds the
        longest dependency chain (see Berglund and van der Merwe, 2023).
        """
        lookaheads = [0] * len(self.names)
        for (left, right), merged in zip(self.ranks, self.merged_ids, strict=True):
            lookaheads[left] = lookaheads[merged] = max(
                lookaheads[left], lookaheads[right] + len(self.contents[left])
            )
        return max(lookaheads)

    def tokens(self, data: bytes, ends_word: bool) -> list[int]:
        """Encode non-empty bytes as token ids, merging the lowest-ranked pair first and the leftmost on ties."""
        ids = list(map(self.inner_byte_ids.__getitem__, data))
        get_rank = self.ranks.get
        if ends_word:
            ids[-1] = self.last_byte_ids[data[-1]]
        ranks = list(map(get_rank, pairwise(ids), repeat(_NO_MERGE)))
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            del ranks[index], ids[index]
            ids[index] = merged = self.merged_ids[min_rank]
            if index:
                ranks[index - 1] = get_rank((ids[index - 1], merged), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((merged, ids[index + 1]), _NO_MERGE)
        return ids


def byte_alphabet() -> list[str]:
    """Return each byte's character in token strings: itself if visible, otherwise the next code point from 256."""
    unused_codes = count(256)
    return [
        chr(
            byte if chr(byte).isprintable() and byte != ord(" ") else next(unused_codes)
        )
        for byte in range(256)
    ]
