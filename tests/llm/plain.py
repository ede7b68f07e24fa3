"""Plain versions of operations on small inputs, to compare results with."""

import re
from functools import lru_cache
from hashlib import sha256


def digest(text):
    return sha256(text.encode()).hexdigest()


def row_digest(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def merkle_top(nodes):
    """The top of a tree over ``nodes`` and, for each node, the joined siblings on both sides at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[k : k + 16] for k in range(0, len(nodes), 16)]
    top, above = merkle_top([digest("".join(run)) for run in runs])
    return top, [[("".join(run[:k]), "".join(run[k + 1 :])), *proof] for run, proof in zip(runs, above, strict=True) for k in range(len(run))]


def merkle_proofs(rows):
    """Subroot, root and proof of each (group, id, leaf)."""
    groups = sorted({g for g, _, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    order = lambda row: (row[0] is not None, row[0] or 0, row[1])
    trees = {g: merkle_top([leaf for _, leaf in sorted(((i, leaf) for h, i, leaf in rows if h == g), key=order)]) for g in groups}
    root, above = merkle_top([trees[g][0] for g in groups])
    found = []
    for g, proof in zip(groups, above, strict=True):
        own = sorted(((i, leaf) for h, i, leaf in rows if h == g), key=order)
        found += [(g, i, leaf, trees[g][0], root, below + proof) for (i, leaf), below in zip(own, trees[g][1], strict=True)]
    return found


def fold(leaf, proof):
    for before, after in proof:
        leaf = digest(before + leaf + after)
    return leaf


def cheapest_edits(turns):
    """Least (cost, edits, lines) over all repairs of (role, text, fault), by trying every edit of every turn."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @lru_cache(None)
    def best(at, last, inserted):
        options = [(0, "", ())] if at == len(turns) and last in ("", "a") else []

        def step(edit, cost, line, used, state, inserts=0):
            rest = best(at + used, state, inserts)
            if rest:
                options.append((cost + rest[0], edit + rest[1], line + rest[2]))

        for role in ("user", "assistant"):
            if (last, role[0]) in after and inserted < 3:
                step("I", 5, ((role, ""),), 0, role[0], inserted + 1)
        if at < len(turns):
            role, text, fault = turns[at]
            step("D", 2, (), 1, last)
            if fault not in ("blank", "duplicate"):
                cut = 5 * (fault == "truncated")
                if (last, role[:1]) in after:
                    step("K", cut, ((role, text),), 1, role[0])
                for new in ("user", "assistant"):
                    if (last, new[0]) in after:
                        step("R", 1 + cut, ((new, text),), 1, new[0])
        return min(options, default=None)

    return best(0, "", 0)


def repaired(rows):
    """Counts, cheapest repair and hash of one conversation of (turn, role, text)."""
    rows = sorted(((t, r or " ", x or " ") for t, r, x in rows), key=lambda x: (x[0] is not None, x[0] or 0, x[1:]))
    seen, turns, white = set(), [], "\x20\x09-\x0D"
    for _, role, text in rows:
        solid = re.findall(f"[^{white}]", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    cost, edits, lines = cheapest_edits(tuple(turns))
    count = [sum(f == x for _, _, f in turns) for x in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *count, illegal, cost, edits, digest("\n".join(f"{r}:{t}" for r, t in lines)))
