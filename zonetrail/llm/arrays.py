"""NumPy steps that tasks use to work on many rows at once."""

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths starts."""
    return np.cumsum(counts) - counts


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive runs of these lengths, its run and its place in that."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - run_offsets(counts)[run]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    opens = np.zeros(len(columns[0]), dtype=bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def run_slices(*columns: np.ndarray) -> list[slice]:
    """The runs of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns)).tolist()
    return [slice(*ends) for ends in zip(starts, [*starts[1:], len(columns[0])])]


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. For integers, sorting is far quicker than ``np.unique``."""
    values = np.sort(values)
    return values[is_run_start(values)]
