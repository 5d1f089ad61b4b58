"""Tune glibc malloc so that a task reuses memory across batches.

A network allocates and frees the same large arrays for every batch. By default glibc returns each
one to the operating system, so every page of the next array must be faulted in and zeroed again.
"""

import ctypes
import platform
from collections.abc import Callable, Iterator
from functools import cache, wraps

# mallopt(3) parameters. The defaults are the values glibc adapts to once large arrays are used.
M_TRIM_THRESHOLD = -1
M_MMAP_THRESHOLD = -3
M_MMAP_MAX = -4
DEFAULT_MALLOC_SETTINGS = {
    M_TRIM_THRESHOLD: 2**26,
    M_MMAP_THRESHOLD: 2**25,
    M_MMAP_MAX: 2**16,
}
REUSE_MALLOC_SETTINGS = {M_TRIM_THRESHOLD: 2**31 - 1, M_MMAP_MAX: 0}


@cache
def _load_glibc() -> ctypes.CDLL | None:
    return ctypes.CDLL(None) if platform.libc_ver()[0] == "glibc" else None


def _configure_malloc(settings: dict[int, int]) -> None:
    if (libc := _load_glibc()) is not None:
        for parameter, value in settings.items():
            libc.mallopt(parameter, value)
        libc.malloc_trim(ctypes.c_size_t(DEFAULT_MALLOC_SETTINGS[M_TRIM_THRESHOLD]))


def reusing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a batch iterator function so that freed memory is kept for reuse until the task ends.

    Has no effect with C libraries other than glibc.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        _configure_malloc(REUSE_MALLOC_SETTINGS)
        try:
            yield from task(batches)
        finally:
            _configure_malloc(DEFAULT_MALLOC_SETTINGS)

    return wrapper
