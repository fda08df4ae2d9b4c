"""A keyed permutation of any range of integers (Black and Rogaway 2002)."""

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network that decrypts if ``inverse``. Each ``tweak`` selects a new permutation."""

    key: bytes
    inverse: bool = False

    def permute(
        self,
        value: int,
        size: int,
        tweak: str,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute ``value`` within the integers in ``[0, size)`` that satisfy ``is_valid``.

        Uses cycle walking: the network permutes the smallest square domain covering the range, and
        is reapplied until the result is valid and in range. ``value`` must itself be both.
        """
        modulus = math.isqrt(size - 1) + 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}/{size:x}/".encode()
        )
        n_bytes = modulus.bit_length() // 8 + 16

        def round_function(round_no: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(b"%d/%x" % (round_no, half))
            return int.from_bytes(state.digest(n_bytes))

        while True:
            left, right = divmod(value, modulus)
            if self.inverse:
                for round_no in reversed(range(_ROUNDS)):
                    left, right = (
                        right - round_function(round_no, left)
                    ) % modulus, left
            else:
                for round_no in range(_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_no, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size and is_valid(value):
                return value

    def permute_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute ``symbols`` as one mixed-radix integer, keeping each within its own alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
