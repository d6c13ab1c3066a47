"""Count greedy WordPiece tokens in linear time without materializing them (based on Song et al., 2021)."""

from collections import deque
from collections.abc import Iterable

from pyspark.sql import DataFrame

from riskframe.llm.batches import BoundedCache, map_texts

_ROOT = 0


class LongestMatchAutomaton:
    """A trie of word pieces with failure links.

    When a node has no transition for the next character, longest-match-first would emit ``pops[node]``
    tokens and resume at ``failure[node]``. Following that link avoids backtracking.
    """

    def __init__(self, pieces: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self.failure: list[int | None] = [None] * len(self.children)
        self.pops = [0] * len(self.children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                link = (
                    (_ROOT, 1)
                    if node in terminal_nodes
                    else self._link(parent, character)
                )
                self.failure[node], self.pops[node] = link
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of tokens in a word, or 0 if greedy matching cannot tokenize it."""
        children = self.children
        failure = self.failure
        pops = self.pops
        node, n_tokens = _ROOT, 0
        for character in " " + word:
            while character not in children[node]:
                node, n_tokens = failure[node], n_tokens + pops[node]
                if node is None:
                    return 0
            node = children[node][character]
        while node != _ROOT:
            node, n_tokens = failure[node], n_tokens + pops[node]
            if node is None:
                return 0
        return n_tokens

    def _insert(self, piece: str) -> int:
        node = _ROOT
        for character in piece:
            node = self.children[node].setdefault(character, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _link(self, parent: int, character: str) -> tuple[int | None, int]:
        """Compute a child's failure link and pop count by following the parent's links until ``character`` matches."""
        node = self.failure[parent]
        pops = self.pops[parent]
        while node is not None and character not in self.children[node]:
            node, pops = self.failure[node], pops + self.pops[node]
        return (None, 0) if node is None else (self.children[node][character], pops)


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row.

    ``pieces`` uses the format returned by ``vocabulary.read_word_pieces``. Words are split on whitespace and have
    no length limit. An untokenizable word counts as one unknown token. Null or blank text yields zero counts.
    """
    token_count_cache = BoundedCache(LongestMatchAutomaton(pieces).count)

    def count_text_tokens(text: bytes) -> tuple[int, int, int]:
        tokens_per_word = list(
            map(token_count_cache.__getitem__, text.decode(errors="replace").split())
        )
        n_unknown = tokens_per_word.count(0)
        return len(tokens_per_word), sum(tokens_per_word) + n_unknown, n_unknown

    return map_texts(
        docs, count_text_tokens, "n_words bigint, n_tokens bigint, n_unknown bigint"
    )
