"""Build the skip-chain CRF graph (tokens, features and edges) for a batch of texts.

Nodes are tokens containing an uppercase letter or a digit, values assigned to a secret, and tokens
that share a stem with a cued node in the same text. A node is *cued* if it follows a cue word,
overlaps a regex match, or is chained shortly after such a node. All remaining tokens are fixed to
the label ``other`` and only contribute context features to nearby nodes.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from spokeflow.llm.pii_patterns import PATTERN_KINDS, Span
from spokeflow.llm.skip_chain import Graph

LABELS = ("other", "name", "secret", "account", "contact")
PATTERN_LABELS = {
    "email": "contact",
    "ip": "other",
    "card": "account",
    "phone": "contact",
}

# Cue words that precede PII, and connector words between a cue and its value, in four languages.
# They are only features; their weights are learned in training.
CUES = {
    "title": "dr frau herr madame miss mme monsieur mr mrs ms mx prof señor señora sr sra",
    "greeting": "bonjour cheers dear hallo hello hi hola regards sincerely thanks",
    "naming": "author autor customer name nom nombre patient signed surname",
    "secret": "api_key apikey bearer contraseña key passwd password passwort pwd secret token",
    "account": "account card compte cuenta iban konto passport ssn",
    "contact": "call fax mobile phone tel telefon telephone teléfono téléphone",
    "copula": "es est is ist was",
    "numbering": "no nr number nummer numéro número",
}

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_MARK = 8
_JOINER = 16
_WORD_CHAR_MASK = _LOWER | _UPPER | _DIGIT
_QUOTES = "\" '"
_PUNCTUATION_GROUPS = (".", ",", ": =", _QUOTES, "(", ")", "\n ! ?")
_LENGTH_BUCKETS = (2, 3, 4, 5, 7, 10, 13, 20, 32)
# A digit group at least this long can be matched without the rest of its number.
_LONG_GROUP_LENGTH = 6

# A token's class is its cue or punctuation group, if any, and otherwise its character-kind bitmask.
_FIRST_CUE_CLASS = 8
_NUM_CLASSES = _FIRST_CUE_CLASS + len(CUES) + len(_PUNCTUATION_GROUPS)
_CLASS_IDS = {
    name: _FIRST_CUE_CLASS + index
    for index, name in enumerate([*CUES, *_PUNCTUATION_GROUPS])
}
_NUM_TEMPLATES = 9
_TEMPLATE_SIZE = _NUM_CLASSES**2
# Lowercase repeats of a cued mention get only this feature, and short numeric repeats only the next
# one. Sharing features with cued mentions would train the CRF to miss those mentions.
_REPEAT_FEATURE = _NUM_TEMPLATES * _TEMPLATE_SIZE
FEATURE_COUNT = _REPEAT_FEATURE + 2


def _classify_char(char: str) -> int:
    if char.isalnum():
        return _DIGIT if char.isdigit() else _UPPER if char.isupper() else _LOWER
    if char in "-_./@+":
        return _MARK | _JOINER
    return 0 if char.isspace() and char != "\n" else _MARK


def _fold_char(char: str) -> int:
    code_point = ord(char.lower()[0])
    return code_point if code_point < 128 else 128 + code_point % 128


# Lookup tables for the Basic Multilingual Plane; higher code points map to the last entry.
_CHAR_KINDS = np.array([_classify_char(chr(code)) for code in range(0x10000)], np.uint8)
_FOLDED_CHARS = np.array([_fold_char(chr(code)) for code in range(0x10000)], np.uint8)


def _encode_stem(word: str) -> int:
    """Pack the first eight case-folded characters into an integer."""
    return int.from_bytes(bytes(map(_fold_char, word[:8])), "little")


_CLASS_BY_STEM = {
    _encode_stem(word): _CLASS_IDS[name]
    for name in _CLASS_IDS
    for word in CUES.get(name, name).split(" ")
}
_KNOWN_STEMS, _KNOWN_CLASSES = np.array(
    sorted(_CLASS_BY_STEM.items()), np.uint64
).T.copy()


class TokenGraph:
    """Skip-chain graph built from ``texts`` and their regex spans. Edges never cross texts.

    Chain edges connect adjacent nodes, directly or across one punctuation mark. Skip edges connect
    nodes with the same stem at any distance. They form a star around a hub, preferably a cued
    mention, so each mention needs one edge and any two mentions are at most two hops apart.
    Short digit groups match only at the same position within the same full number.
    """

    def __init__(
        self, texts: Sequence[str], pattern_spans: Sequence[Sequence[Span]]
    ) -> None:
        # Pad each text with enough newlines that context features cannot reach adjacent texts.
        padding = "\n" * 8
        self._origins = np.cumsum(
            [len(padding), *(len(text) + len(padding) for text in texts)]
        )
        encoded = padding.join(["", *texts, ""]).encode("utf-32-le")
        starts, ends, shapes, stems, classes = _tokenize(np.frombuffer(encoded, "<u4"))

        is_base_node = (shapes & (_UPPER | _DIGIT)) > 0
        secret_tokens = np.flatnonzero(
            (classes[:-1] == _CLASS_IDS["secret"]) & (classes[1:] == _CLASS_IDS[": ="])
        )
        secret_tokens += 2 + (classes[secret_tokens + 2] == _CLASS_IDS[_QUOTES])
        is_base_node[secret_tokens] = shapes[secret_tokens] > 0
        nodes = np.flatnonzero(is_base_node)
        self._locate(starts[nodes], ends[nodes], pattern_spans)
        chain_masks = self._chains(nodes, classes)
        is_chained = chain_masks[0] | chain_masks[1]
        is_cued = (_find_preceding_cue(classes, nodes) > 0) | (self._patterns > 0)
        for _ in range(2):
            is_cued[1:] |= is_cued[:-1] & is_chained

        # Lowercase repeats are labeled through their skip edges and get no chain edges.
        is_repeat = _flag_repeated_mentions(
            stems, starts, self._origins, nodes[is_cued]
        )
        nodes = np.flatnonzero(is_base_node | (is_repeat & (shapes > 0)))
        self._locate(starts[nodes], ends[nodes], pattern_spans)
        base_indices = np.flatnonzero(is_base_node[nodes])
        is_cued = _indices_to_mask(len(nodes), base_indices[is_cued])
        self._chained = _indices_to_mask(len(nodes), base_indices[:-1][is_chained])[:-1]

        context = {
            offset: classes[nodes + offset].astype(np.intp) for offset in range(-3, 2)
        }
        shape = shapes[nodes].astype(np.intp)
        length = self._ends - self._starts
        length_bucket = np.searchsorted(_LENGTH_BUCKETS, length, "right")
        cue = _find_preceding_cue(classes, nodes)
        features = [
            shape * _NUM_CLASSES + length_bucket,
            self._patterns,
            context[0] * _NUM_CLASSES + context[1],
            context[-1] * _NUM_CLASSES + context[0],
            context[-2] * _NUM_CLASSES + context[-1],
            context[-3] * _NUM_CLASSES + context[-2],
            cue * _NUM_CLASSES + shape,
            cue * _NUM_CLASSES + length_bucket,
            cue * _NUM_CLASSES + context[-1],
        ]

        in_chain = np.zeros(len(nodes), bool)
        in_chain[:-1] |= self._chained
        in_chain[1:] |= self._chained
        is_initial = in_chain & (length == 1) & (shape != _DIGIT)
        is_digit_pair = self._chained & (shape[:-1] == _DIGIT) & (shape[1:] == _DIGIT)
        number_ranges = np.flatnonzero(
            np.diff(is_digit_pair, prepend=0, append=0)
        ).reshape(-1, 2) + (0, 1)
        for first, end in number_ranges[is_cued[number_ranges[:, 0]]]:
            is_cued[first:end] = True
        canonical_nodes = _align_digit_groups(
            number_ranges, self._rows, stems[nodes], is_cued & (shape == _DIGIT)
        )
        match_keys = (
            np.where(length < _LONG_GROUP_LENGTH, canonical_nodes, -1),
            stems[nodes],
            self._rows,
        )
        skip_edges = _build_skip_edges(np.flatnonzero(~is_initial), match_keys, is_cued)
        has_cued_hub = is_cued[skip_edges[0]]

        # Lowercase words, single letters and short numbers are common enough to outweigh their hub.
        is_common = ~is_base_node[nodes] | (
            length < np.where(shape == _DIGIT, _LONG_GROUP_LENGTH, 2)
        )
        is_cued_repeat = (
            _indices_to_mask(len(nodes), skip_edges[1, has_cued_hub])
            | ~is_base_node[nodes]
        )
        is_follower = is_common & ~is_cued & (is_cued_repeat | ~in_chain)
        edges = [base_indices[:-1][mask] + np.array([[0], [1]]) for mask in chain_masks]
        edges = [
            endpoints[:, ~is_follower[endpoints].any(axis=0)] for endpoints in edges
        ]
        edges += [skip_edges[:, has_cued_hub], skip_edges[:, ~has_cued_hub]]
        features = features + _TEMPLATE_SIZE * np.arange(_NUM_TEMPLATES)[:, None]
        uses_repeat_feature = ~is_base_node[nodes] | (
            is_follower & is_cued_repeat & (shape == _DIGIT)
        )
        features = np.where(
            uses_repeat_feature, _REPEAT_FEATURE + is_base_node[nodes], features
        )
        self.graph = Graph(features, edges, np.flatnonzero(is_follower))

    def covering(
        self, spans: Sequence[Sequence[Span]], kind_ids: dict[str, int]
    ) -> np.ndarray:
        """Return, for each node, the kind ID of the last span that overlaps it, or 0 if none."""
        node_kind_ids = np.zeros(len(self._starts), np.intp)
        for text_offset, text_spans in zip(self._origins.tolist(), spans):
            for kind, start, end in text_spans:
                first = np.searchsorted(self._ends, text_offset + start, "right")
                node_kind_ids[
                    first : np.searchsorted(self._starts, text_offset + end)
                ] = kind_ids[kind]
        return node_kind_ids

    def spans(self, labels: np.ndarray) -> Iterator[tuple[int, Span]]:
        """Yield ``(text index, span)`` for each chain of same-label nodes outside regex matches."""
        labels = np.where(self._patterns > 0, 0, labels)
        continues_span = np.zeros(len(labels) + 1, bool)
        continues_span[1:-1] = self._chained & (labels[1:] == labels[:-1])
        first_nodes, last_nodes = (
            np.flatnonzero((labels > 0) & ~mask)
            for mask in (continues_span[:-1], continues_span[1:])
        )
        for first, last in zip(first_nodes, last_nodes):
            row = int(self._rows[first])
            start, end = (
                np.array([self._starts[first], self._ends[last]]) - self._origins[row]
            )
            yield row, (LABELS[labels[first]], int(start), int(end))

    def _locate(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        pattern_spans: Sequence[Sequence[Span]],
    ) -> None:
        self._starts, self._ends = starts, ends
        self._rows = np.searchsorted(self._origins, starts, "right") - 1
        self._patterns = self.covering(
            pattern_spans, {kind: i + 1 for i, kind in enumerate(PATTERN_KINDS)}
        )

    def _chains(self, nodes: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
        """Return masks of nodes chained to the next directly and across one punctuation mark."""
        next_class = classes[nodes + 1]
        length = self._ends - self._starts
        token_gap = np.diff(nodes)
        char_gap = self._starts[1:] - self._ends[:-1]
        has_closing_mark = ((next_class == _CLASS_IDS["."]) & (length == 1)) | (
            next_class == _CLASS_IDS[")"]
        )
        is_bridged = has_closing_mark[:-1] | (
            (next_class == _CLASS_IDS[_QUOTES])[:-1] & (char_gap == 1)
        )
        return [
            (token_gap == 1) & (char_gap <= 2),
            (token_gap == 2) & (char_gap <= 2) & is_bridged,
        ]


def _tokenize(code_points: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the start, end, shape, stem and class of every word and punctuation token."""
    kinds = _CHAR_KINDS.take(code_points, mode="clip")
    in_word = (kinds & _WORD_CHAR_MASK) > 0
    in_word[1:-1] |= (kinds[1:-1] >= _JOINER) & in_word[:-2] & in_word[2:]
    continues_word = np.zeros(len(code_points) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    starts = np.flatnonzero((kinds > 0) & ~continues_word[:-1])
    ends = np.flatnonzero((kinds > 0) & ~continues_word[1:]) + 1
    kind_flags = np.bitwise_or.reduceat(kinds, starts) & _WORD_CHAR_MASK
    shapes = kind_flags | (kinds[starts] == _UPPER).view(np.uint8) << 3

    folded = np.append(
        _FOLDED_CHARS.take(code_points, mode="clip"), np.zeros(7, np.uint8)
    )
    byte_windows = np.ndarray(len(code_points), "<u8", folded, strides=1)
    masks = np.array([256**length - 1 for length in range(9)], np.uint64)
    stems = byte_windows[starts] & masks.take(ends - starts, mode="clip")
    stem_indices = np.searchsorted(_KNOWN_STEMS[:-1], stems)
    classes = np.where(
        _KNOWN_STEMS[stem_indices] == stems, _KNOWN_CLASSES[stem_indices], kind_flags
    )
    return starts, ends, shapes, stems, classes


def _find_preceding_cue(classes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the class of the cue before each node, skipping connectors and punctuation, or 0."""
    cue = np.zeros_like(nodes)
    for offset in range(-4, 0):
        prev_class = classes[nodes + offset].astype(np.intp)
        is_connector = prev_class >= _CLASS_IDS["copula"]
        cue = np.where(
            is_connector, cue, np.where(prev_class >= _FIRST_CUE_CLASS, prev_class, 0)
        )
    return cue


def _indices_to_mask(size: int, indices: np.ndarray) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[indices] = True
    return mask


def _flag_repeated_mentions(
    stems: np.ndarray,
    starts: np.ndarray,
    text_offsets: np.ndarray,
    mentions: np.ndarray,
) -> np.ndarray:
    """Return a mask of the tokens that share a stem with one of ``mentions`` in the same text."""
    if not len(mention_stems := np.unique(stems[mentions])):
        return np.zeros(len(stems), bool)
    stem_indices = np.searchsorted(mention_stems[:-1], stems)
    candidates = np.flatnonzero(mention_stems[stem_indices] == stems)
    candidate_keys, mention_keys = (
        np.searchsorted(text_offsets, starts[tokens], "right") * len(mention_stems)
        + stem_indices[tokens]
        for tokens in (candidates, mentions)
    )
    return _indices_to_mask(
        len(stems), candidates[np.isin(candidate_keys, mention_keys)]
    )


def _align_digit_groups(
    number_ranges: np.ndarray, rows: np.ndarray, stems: np.ndarray, is_cued: np.ndarray
) -> np.ndarray:
    """Map each digit group to its node in a canonical mention of the same full number, or to -1.

    ``number_ranges`` are the node ranges that form chains of digit groups. A cued number is also
    matched inside a longer chain, e.g. when it is repeated next to a year or a count.
    """
    canonical_nodes = np.full(len(stems), -1)
    first_seen = {}
    uncued_chains = []
    cued_numbers = defaultdict(lambda: defaultdict(dict))
    for first, end in number_ranges.tolist():
        row = rows[first]
        number_key = stems[first:end].tobytes()
        canonical_nodes[first:end] = first_seen.setdefault(
            (row, number_key), np.arange(first, end)
        )
        if is_cued[first]:
            cued_numbers[row][end - first][number_key] = first_seen[row, number_key]
        else:
            uncued_chains.append((row, first, end))
    for node in np.flatnonzero(is_cued & (canonical_nodes < 0)):
        cued_numbers[rows[node]][1][stems[node].tobytes()] = -1
    for row, first, end in uncued_chains:
        for size, mentions in sorted(cued_numbers[row].items()):
            for start in range(first, end - size + 1):
                if (number_key := stems[start : start + size].tobytes()) in mentions:
                    canonical_nodes[start : start + size] = mentions[number_key]
    return canonical_nodes


def _build_skip_edges(
    nodes: np.ndarray, keys: Sequence[np.ndarray], is_cued: np.ndarray
) -> np.ndarray:
    nodes = nodes[np.lexsort([~is_cued[nodes], *(key[nodes] for key in keys)])]
    is_hub = np.ones(len(nodes), bool)
    is_hub[1:] = np.any([np.diff(key[nodes]) != 0 for key in keys], axis=0)
    hubs = nodes[is_hub][np.cumsum(is_hub) - 1]
    return np.stack([hubs, nodes])[:, ~is_hub]
