"""Deterministic dropout masks that can be regenerated for any token range in an update."""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

_LEVELS = 1 << 16
_DRAWS_PER_WORD = 4


@dataclass(frozen=True)
class Dropout:
    """Dropout masks for the update identified by ``key``, starting at ``first_token``.

    A token's mask depends only on its index, not on how the update is split into passes.
    """

    rate: float
    key: tuple[int, ...] = ()
    first_token: int = 0

    def after(self, n_tokens: int) -> Dropout:
        """Return a copy with the token offset advanced by ``n_tokens``."""
        return replace(self, first_token=self.first_token + n_tokens)

    def masks(self) -> Callable[[tuple], np.ndarray] | None:
        """Return a mask function for one forward pass, or None if dropout is disabled.

        Each call takes a shape and returns the next mask: first the embeddings', then each layer's.
        """
        layer_counter = itertools.count()
        drop_threshold = int(self.rate * _LEVELS)

        def generate_mask(shape: tuple) -> np.ndarray:
            n_tokens, width = shape
            n_words = -(-width // _DRAWS_PER_WORD)
            rng = np.random.PCG64([*self.key, next(layer_counter)]).advance(
                self.first_token * n_words
            )
            draws = rng.random_raw((n_tokens, n_words)).view(np.uint16)[:, :width]
            return (draws >= drop_threshold) * np.float32(
                _LEVELS / (_LEVELS - drop_threshold)
            )

        return generate_mask if drop_threshold else None


NO_DROPOUT = Dropout(0.0)
