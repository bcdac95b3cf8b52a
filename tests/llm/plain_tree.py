"""The tree of conversation beginnings by dictionaries, to compare with."""

from collections import defaultdict
from hashlib import sha256


def plain_tree(conversations):
    """{conv_id: [(role, text), ...]} -> sorted rows as the library returns them."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    out = []
    for node, ids in members.items():
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                    leaves[node], saved[node], sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])
