"""Brute-force reference implementations and sample inputs shared across tests."""

import os
from collections.abc import Iterable
from functools import cache

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from sluice.llm.tokenizer import DEFAULT_FILE

# Synthetic edge cases for text splitting and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  two  spaces \t and\r\nline ends  \n",
    "it's we'll 'tis , , . .a, b.,c 3.14, 1,000",
    "a  <|endoftext|> b<|endoftext|>,<|endoftext",
    "no break   wide　   x\x1c y \x85z \x00",
    "日本語のテキスト、句読点。😀 👩‍👩‍👧 é, \U0001e4d0\U0001e4d1. \U00031350,",
    "x" * 3_000,
]


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return sorted(zip(*(column.to_pylist() for column in table.columns)))


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
