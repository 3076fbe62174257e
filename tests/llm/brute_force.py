"""Brute-force reference implementations of the corpus operators. Documents are held in {doc_id: text} dicts."""

import hashlib
import heapq
import itertools
import math
import re
from collections import Counter

import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def simhash(text, size=3):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [tokens[i : i + size] for i in range(max(len(tokens) - size, 0) + 1)]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    members = {node: {node} for node in nodes}
    for a, b in edges:
        if members[a] is not members[b]:
            merged = members[a] | members[b]
            members.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in members.items()}


def hamming_components(fingerprints, radius):
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return components(fingerprints, edges)


def compute_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def boilerplate(rows, max_documents, max_fraction, min_threshold):
    """For each (host, text), return the lines whose frequency across the host's distinct texts exceeds its limit."""

    def get_keyed_lines(text):
        lines = [line for line in (text or "").split("\n") if words(line)]
        line_terms = (
            re.findall(r"[^\W_]+", re.sub("[0-9]+", "0", line.lower()))
            for line in lines
        )
        return [
            (line, tuple(terms or words(line)))
            for line, terms in zip(lines, line_terms)
        ]

    distinct_docs = {row for row in rows if words(row[1])}
    doc_counts = Counter(host for host, _ in distinct_docs)
    doc_freq = Counter(
        (host, key)
        for host, text in distinct_docs
        for key in {key for _, key in get_keyed_lines(text)}
    )
    limits = {
        host: min(max(max_fraction * count, min_threshold), max_documents)
        for host, count in doc_counts.items()
    }
    return [
        [
            line
            for line, key in get_keyed_lines(text)
            if doc_freq[host, key] > limits[host]
        ]
        for host, text in rows
    ]


def compute_language_probabilities(text, model):
    """Return each language's probability, counting character n-grams without vectorization."""
    normalized = re.sub(r"[\x00-@\[-`{-\x7f]+", " ", f" {text.lower()} ")
    counts, n_buckets = Counter(), len(model.idf)
    for ngram in (
        normalized[i : i + size]
        for size in (1, 2, 3, 4)
        for i in range(len(normalized) - size + 1)
    ):
        value = 0
        for char in ngram:
            value = (value + ord(char)) * 0x9E3779B1 % 2**32
        counts[value * n_buckets >> 32] += 1
    tfidf = {
        feature: (1 + math.log(count)) * float(model.idf[feature])
        for feature, count in counts.items()
    }
    norm = math.hypot(*tfidf.values())
    logits = [0.0] * len(model.languages)
    for feature, value in (tfidf | {n_buckets: 0.05 * norm}).items():
        for index in range(
            model.support.starts[feature], model.support.starts[feature + 1]
        ):
            logits[model.support.owners[index]] += (
                float(model.weights[index]) * value / norm
            )
    return dict(
        zip(model.languages, softmax([logit / model.temperature for logit in logits]))
    )


def classify_license(paragraph, model):
    """Return a paragraph's predicted class, its probability and the similarity to that class's closest template."""
    terms = re.findall(r"[^\W_]+", paragraph.lower().replace("licence", "license"))
    ngrams = {*terms, *map(" ".join, itertools.pairwise(terms))}
    features = {
        index for index, ngram in enumerate(model.vocabulary) if ngram in ngrams
    }
    summands = zip(model.intercepts, *(model.weights[feature] for feature in features))
    logits = [sum(column) / model.temperature for column in summands]
    probabilities = softmax([logits[0] + model.unknown_bias, *logits[1:]])
    label = probabilities.index(max(probabilities))

    def sum_weights(indices):
        return sum(1 / model.spread[index] for index in indices)

    similarities = [
        sum_weights(features.intersection(template)) / sum_weights(template)
        for template in model.templates[label]
        if template
    ]
    return model.classes[label], probabilities[label], max(similarities)


def softmax(logits):
    exp_logits = [math.exp(logit - max(logits)) for logit in logits]
    return [value / sum(exp_logits) for value in exp_logits]


def remove_duplicate_substrings(docs, size):
    """Return each document's words after removing windows that also occur in a document with a lower ID."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(docs):
        tokens = words(docs[doc_id])
        windows = [
            " ".join(tokens[i : i + size]) for i in range(len(tokens) - size + 1)
        ]
        removed = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(size)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(tokens) if i not in removed
        ]
        seen.update(windows)
    return deduplicated


def find_secrets_by_pattern(text, assignment_group=2):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    assignments = re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
    spans = [
        ("assign", *m.span(assignment_group)) for m in assignments if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def quantize_embeddings(embeddings, scale=64):
    return {
        vec_id: [math.floor(scale * x) for x in vector]
        for vec_id, vector in embeddings.items()
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }


def rank_by_inner_product(vectors, query_id):
    """Return (ID, exact score) pairs for all other vectors, in descending score order."""
    scores = {
        vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
        for vec_id in vectors
        if vec_id != query_id
    }
    return sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))


def clamp_to_int64(score):
    return min(max(score, -(2**63)), 2**63 - 1)


def top_k_inner_products(vectors, query_ids, k):
    """Return (query ID, rank, vector ID, score) rows for each query's top `k` matches."""
    return sorted(
        (query_id, rank, vec_id, clamp_to_int64(score))
        for query_id in query_ids
        for rank, (vec_id, score) in enumerate(
            rank_by_inner_product(vectors, query_id)[:k], 1
        )
    )


def mine_hard_negatives(
    vectors, labels, anchor_ids, max_positives=5, max_negatives=10, pct_range=(30, 90)
):
    """Return (anchor, positive, rank, negative, positive score, negative score) rows."""
    rows = []
    for anchor in anchor_ids:
        ranked = rank_by_inner_product(vectors, anchor)
        candidates = [hit for hit in ranked if labels[hit[0]] != labels[anchor]]
        for positive, pos_score in [
            hit for hit in ranked if labels[hit[0]] == labels[anchor]
        ][:max_positives]:
            hard_negatives = [
                hit
                for hit in candidates
                if pct_range[0] * pos_score <= 100 * hit[1] <= pct_range[1] * pos_score
            ]
            for rank, (negative, neg_score) in enumerate(
                hard_negatives[:max_negatives], 1
            ):
                rows.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        clamp_to_int64(pos_score),
                        clamp_to_int64(neg_score),
                    )
                )
    return sorted(rows)


def detect_turn_faults(turns):
    """Return the first applicable fault (blank, duplicate, truncated) for each (role, text) turn, or None."""
    faults, seen = [], set()
    for role, text in turns:
        tokens = words(text)
        fault = "truncated" if tokens and tokens[-1][-1] not in ".!?" else None
        faults.append(
            "blank" if not tokens else "duplicate" if (role, text) in seen else fault
        )
        seen.add((role, text))
    return faults


def find_min_cost_repair(turns, rerole=1, delete=2, insert=5, truncated=5):
    """Search all edit scripts and return the smallest (cost, edit script, repaired turns), compared in that order."""
    faults = detect_turn_faults(turns)
    visited = set()
    queue = [(0, "", 0, ())]
    while True:
        cost, edits, index, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edits, list(repaired)
        if not re.fullmatch("s?(ua)*u?", initials) or (index, initials[-1:]) in visited:
            continue
        visited.add((index, initials[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(
                queue, (cost + insert, edits + "I", index, (*repaired, (role, "")))
            )
        if index == len(turns):
            continue
        heapq.heappush(queue, (cost + delete, edits + "D", index + 1, repaired))
        if faults[index] in (None, "truncated"):
            cost += truncated * (faults[index] == "truncated")
            heapq.heappush(
                queue, (cost, edits + "K", index + 1, (*repaired, turns[index]))
            )
            for role in ("user", "assistant"):
                heapq.heappush(
                    queue,
                    (
                        cost + rerole,
                        edits + "R",
                        index + 1,
                        (*repaired, (role, turns[index][1])),
                    ),
                )


def build_conversation_report(rows, **costs):
    """Return gap and fault counts, repair cost, edit script and digest for a conversation's (turn, role, text) rows."""
    sorted_rows = sorted(
        rows,
        key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "", row[2] or ""),
    )
    turns = [(role or "", text or "") for _, role, text in sorted_rows]
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        (a[:1], b[:1]) not in zip("sua", "uau")
        for (a, _), (b, _) in itertools.pairwise(turns)
    )
    cost, edits, repaired = find_min_cost_repair(turns, **costs)
    fault_counts = map(
        detect_turn_faults(turns).count, ("blank", "duplicate", "truncated")
    )
    return (
        gaps,
        *fault_counts,
        invalid_transitions,
        cost,
        edits,
        sha256("\n".join(map(":".join, repaired))),
    )
