"""Memoization of per-word results, since a few words recur very often in a corpus."""

from collections.abc import Callable, Hashable, Sequence

# Each entry uses about 150 bytes of worker memory.
MAX_ENTRIES = 450_000
MAX_RESULT_BYTES = 128


class BatchCache:
    """A bounded cache for a batch function that maps distinct keys to byte strings."""

    def __init__(self, compute: Callable[[list], list[bytes]]):
        self._compute = compute
        self._known: dict[Hashable, bytes] = {}

    def __call__(self, keys: Sequence[Hashable]) -> list[bytes]:
        results = list(map(self._known.get, keys))
        misses = [index for index, result in enumerate(results) if result is None]
        if len(self._known) + len(misses) > MAX_ENTRIES:
            self._forget_newer_half()
        for index, result in zip(
            misses, self._compute([keys[index] for index in misses])
        ):
            results[index] = result
            if len(result) <= MAX_RESULT_BYTES:
                self._known[keys[index]] = result
        return results

    def _forget_newer_half(self) -> None:
        """Evict the newest half. Common words are cached early, so newer entries recur less."""
        for _ in range(len(self._known) // 2):
            self._known.popitem()
