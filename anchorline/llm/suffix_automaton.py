"""Word-level suffix automaton for one reference shard (Blumer et al., 1985)."""

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Recognizes every contiguous word sequence in the given passages and tracks the first document containing it.

    Passages are ``(doc_id, words)`` pairs and must be in ascending ``doc_id`` order.
    """

    def __init__(self, passages: Iterable[tuple[int, Iterable[bytes]]]):
        self._edges: list[dict[bytes, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._first_documents = [0]
        interned_words, last_state = {}, 0
        for doc_id, words in passages:
            # The empty word never occurs in a text, so it is a separator that stops matches from spanning passages.
            for word in [*words, b""]:
                last_state = self._extend(
                    last_state, interned_words.setdefault(word, word), doc_id
                )

    def matching_statistics(
        self, words: Iterable[bytes], before_doc_id: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among documents with id < ``before_doc_id``."""
        edges = self._edges
        links = self._links
        lengths = self._lengths
        first_documents = self._first_documents
        state = match_length = 0
        for word in words:
            while True:
                target = edges[state].get(word)
                if target and first_documents[target] < before_doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = links[state]
                match_length = lengths[state]
            yield match_length

    def _extend(self, state: int, word: bytes, doc_id: int) -> int:
        edges = self._edges
        links = self._links
        lengths = self._lengths
        new_state = self._add_state({}, 0, lengths[state] + 1, doc_id)
        while (target := edges[state].setdefault(word, new_state)) == new_state:
            state = links[state]
            if state < 0:
                return new_state
        if lengths[target] == lengths[state] + 1:
            links[new_state] = target
            return new_state
        clone = self._add_state(
            edges[target].copy(),
            links[target],
            lengths[state] + 1,
            self._first_documents[target],
        )
        links[new_state] = links[target] = clone
        while state >= 0 and edges[state][word] == target:
            edges[state][word] = clone
            state = links[state]
        return new_state

    def _add_state(
        self, edges: dict[bytes, int], suffix_link: int, length: int, first_doc_id: int
    ) -> int:
        self._edges.append(edges)
        self._links.append(suffix_link)
        self._lengths.append(length)
        self._first_documents.append(first_doc_id)
        return len(self._edges) - 1
