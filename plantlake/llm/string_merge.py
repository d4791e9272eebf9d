"""Serialize sorted runs of byte strings with front coding, and merge them with a loser tree.

Both rely on each string's longest common prefix (LCP) with its predecessor. See Bingmann, Sanders
and Schimek, "Communication-efficient string sorting", 2020.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa

# (LCP with the previous string, string, payload)
RunEntry = tuple[int, bytes, Any]

# A run is compressed and decoded in batches of this many strings, so that a merge holds only one batch of each run.
BATCH_STRINGS = 1024

_EXHAUSTED = (-1, b"", None)


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, skipping the first ``known`` bytes, which are assumed to match."""
    end = min(len(first), len(second))
    if known == end or first[known] != second[known]:
        return known
    diff_bits = int.from_bytes(first[known:end], "big") ^ int.from_bytes(
        second[known:end], "big"
    )
    return end - (diff_bits.bit_length() + 7) // 8


def encode_run(strings: Sequence[bytes], payloads: pa.Table) -> bytes:
    """Front-code sorted strings as their LCP lengths and remaining bytes. ``payloads`` has one row per string."""
    lcps = [0, *map(common_prefix, strings, strings[1:])]
    tails = pa.array([string[lcp:] for string, lcp in zip(strings, lcps)], pa.binary())
    table = payloads.add_column(0, "rest", tails).add_column(
        0, "lcp", pa.array(lcps, pa.uint16())
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table, BATCH_STRINGS)
    return sink.getvalue().to_pybytes()


def decode_run(run: bytes | pa.Buffer) -> Iterator[RunEntry]:
    """Yield the entries of an encoded run, each with its payload as a tuple."""
    string = b""
    for batch in pa.ipc.open_stream(
        run, options=pa.ipc.IpcReadOptions(use_threads=False)
    ):
        lcps, tails, *payload_columns = (
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        )
        for lcp, tail, payload in zip(lcps, tails, zip(*payload_columns)):
            string = string[:lcp] + tail
            yield lcp, string, payload


def merge_runs(runs: Iterable[Iterator[RunEntry]]) -> Iterator[RunEntry]:
    """Merge sorted runs into a single run with updated LCPs, using a loser tree.

    Each node stores the loser of its comparison and that string's LCP with the winner. Along the path
    of the last emitted string, all these LCPs are relative to that string, as is the LCP of the next
    string in its run. Of two strings, the one with the longer LCP therefore sorts first, without
    reading either. Bytes are compared only when the LCPs tie, starting at that offset.
    """
    runs = list(runs)
    n_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    runs += [iter(())] * (n_leaves - len(runs))
    lcps, strings, payloads = map(list, zip(*(next(run, _EXHAUSTED) for run in runs)))
    losers: list[int | None] = [None] * n_leaves

    def replay(contender: int) -> int | None:
        """Replay the comparisons from a run's leaf to the root. During initialization, stop at the first empty node."""
        node = (n_leaves + contender) >> 1
        lcp = lcps[contender]
        while node:
            defender = losers[node]
            if defender is None:
                losers[node] = contender
                return None
            if lcps[defender] > lcp:
                losers[node], contender, lcp = contender, defender, lcps[defender]
            elif lcps[defender] == lcp >= 0:
                contender_key = strings[contender]
                defender_key = strings[defender]
                pair_lcp = common_prefix(contender_key, defender_key, lcp)
                if (
                    defender_key[pair_lcp : pair_lcp + 1]
                    < contender_key[pair_lcp : pair_lcp + 1]
                ):
                    losers[node], contender = contender, defender
                lcps[losers[node]] = pair_lcp
            node >>= 1
        return contender

    for run_idx in range(n_leaves):
        winner = replay(run_idx)
    while lcps[winner] >= 0:
        yield lcps[winner], strings[winner], payloads[winner]
        lcps[winner], strings[winner], payloads[winner] = next(runs[winner], _EXHAUSTED)
        winner = replay(winner)
