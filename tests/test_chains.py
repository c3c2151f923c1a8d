"""Chain roots against a brute-force walk, including cycles and self links."""

import pytest

from contactlake.operators.chains import chain_roots


def brute_force(links):
    out = {}
    for start in links:
        path, seen, node = [start], {start}, start
        root = None
        while True:
            nxt = links[node]
            if nxt is None or nxt not in links:
                root = node
                break
            if nxt in seen:
                root = None
                break
            path.append(nxt)
            seen.add(nxt)
            node = nxt
        out[start] = (root, len(path) - 1)
    return out


GRAPHS = {
    "chains": {"a": None, "b": "a", "c": "b", "d": "c", "e": "zz", "f": "e", "g": None},
    "cycle": {"a": "b", "b": "c", "c": "a", "d": "a", "e": "d", "f": None},
    "self_link": {"a": "a", "b": "a", "c": "b", "d": None},
    "two_cycle_and_tail": {"a": "b", "b": "a", "c": "a", "d": "c", "e": "d", "f": "e", "g": "f"},
    "cycle_beside_long_chain": {"a": "b", "b": "a", "c": "b", **{f"n{i}": (f"n{i - 1}" if i else None) for i in range(19)}},
    "shared_root": {"r": None, **{f"n{i}": "r" for i in range(9)}, "m": "n1"},
    "long_chain": {f"n{i}": (f"n{i - 1}" if i else None) for i in range(40)},
}


@pytest.mark.parametrize("name", list(GRAPHS))
def test_chain_roots_match_brute_force(spark, name):
    links = GRAPHS[name]
    df = spark.createDataFrame(list(links.items()), "contact_id string, previous_contact_id string")
    got = {r["contact_id"]: (r["root_contact_id"], r["depth"]) for r in chain_roots(df).collect()}
    assert got == brute_force(links)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_contact_chains_on_current_contacts(spark, data_dir, folder):
    from contactlake.jobs import contacts
    root = f"{data_dir}/{folder}"
    current = contacts.latest_contacts(spark, root).select("contact_id", "previous_contact_id").collect()
    links = {r["contact_id"]: r["previous_contact_id"] for r in current}
    got = {r["contact_id"]: (r["root_contact_id"], r["depth"]) for r in contacts.contact_chains(spark, root).collect()}
    assert got == brute_force(links)
