"""An n-gram trie of Elias-Fano sequences (Pibiri and Venturini, 2017), stored as one file.

Each level lists the children of all nodes in the previous level, in order. Its *pointers* are the
start offsets of each node's children. Its *words* are the child ids, each offset by the last value
of the preceding node's children, so the whole level is one increasing sequence. A child is looked
up by a successor search for its id plus that base. The last level holds the value columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc

from panelcast.llm.arrays import run_start_mask
from panelcast.llm.elias_fano import EliasFano, encode

# Probabilities are quantized to one byte on a log grid that is finest near 1. The last code is 0.
ZERO_CODE = 255
_MIN_LOG_PROB = -16.0
PROBABILITY_CODEBOOK = np.append(
    10 ** (_MIN_LOG_PROB * np.linspace(0, 1, ZERO_CODE) ** 2), 0.0
)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantize positive probabilities to indices into `PROBABILITY_CODEBOOK`."""
    scaled_log_probs = np.clip(np.log10(probabilities) / _MIN_LOG_PROB, 0, 1)
    return np.rint((ZERO_CODE - 1) * np.sqrt(scaled_log_probs)).astype(np.uint8)


def encode_trie_levels(ngrams: Sequence[np.ndarray]) -> dict[str, bytes]:
    """Encode distinct, lexicographically sorted n-grams, given as columns of 1-based word ids."""
    levels, parents = {}, np.zeros(1, np.int64)
    is_node_start = np.zeros(len(ngrams[0]), bool)
    for depth, column in enumerate(ngrams):
        is_node_start |= run_start_mask(column)
        nodes = np.flatnonzero(is_node_start)
        pointers = np.append(np.searchsorted(nodes, parents), len(nodes))
        words = column[nodes]
        bases = np.append(0, np.cumsum(words[pointers[1:-1] - 1]))[: len(parents)]
        levels[f"pointers{depth}"] = encode(pointers)
        levels[f"words{depth}"] = encode(words + np.repeat(bases, np.diff(pointers)))
        parents = nodes
    return levels


def find_leaves(
    levels: Mapping[str, bytes], ngrams: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each n-gram's index in the last level, or -1 if it is missing.

    Sorted queries are faster because adjacent n-grams with a common prefix share context lookups.
    """
    leaves = np.full(len(ngrams[0]), -1)
    active_queries = np.arange(len(leaves))
    nodes = np.zeros(len(leaves), np.int64)
    for depth, column in enumerate(ngrams):
        pointers, words = (
            EliasFano(levels[f"{name}{depth}"]) for name in ("pointers", "words")
        )
        is_run_start = run_start_mask(nodes)
        contexts = nodes[is_run_start]
        context_indices = np.cumsum(is_run_start) - 1
        starts = pointers[contexts]
        ends = pointers[contexts + 1]
        bases = np.zeros(len(contexts), np.int64)
        bases[starts > 0] = words[starts[starts > 0] - 1]
        positions, is_match = words.successor(
            bases[context_indices] + column[active_queries]
        )
        found = (
            is_match
            & (positions >= starts[context_indices])
            & (positions < ends[context_indices])
        )
        active_queries = active_queries[found]
        nodes = positions[found]
    leaves[active_queries] = nodes
    return leaves


def write_parts(uri: str, parts: Mapping[str, bytes]) -> None:
    """Atomically write named byte strings to an Arrow IPC file."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    columns = [pa.array([part], pa.large_binary()) for part in parts.values()]
    batch = pa.record_batch(columns, names=list(parts))
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as sink, ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(temp_path, path)


def load_parts(uri: str) -> dict[str, pa.Buffer]:
    """Load a file written by `write_parts`, memory-mapping it if local and fetching it if not."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    source = pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    batch = ipc.open_file(source).get_batch(0)
    return {name: batch[name][0].as_buffer() for name in batch.schema.names}
