"""Small edge-case input tables with many ties, nulls, duplicates, cycles and malformed replies.

All data, including the corrupt replies and files, is synthetic.
"""

import json
import random
from datetime import timedelta
from itertools import pairwise
from xml.sax.saxutils import escape

from tests import documents
from tests.support import NEW_YEAR, clean, sha256_hex

DISEASE_WORDS = [
    "acute",
    "fever",
    "Palsy",
    "type",
    "1",
    "12",
    "Sjögren's",
    "x-linked",
    "feverish",
]
DRUG_WORDS = ["alfamab", "Betanib", "sodium", "/", "alfa", "gammazole"]
FAILED_IDS = [None, "", "Error", "Error", "ERROR", "NONE", "NameRes Failed"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "None",
    "NA",
    '"',
    '""',
    "\\",
    '\\"',
    'a "quoted", \ttabbed\\',
    "two\nlines\r\nand\rmore\n",
    "\r",
    "#hash",
    "\ufeffmark",
    "nul\x00in it",
    " <p>a\xa0<b>b</b></p> <>\x1c< c\x0b ",
    "\u212a\u0130 \U0001f48a \uffee\x85",
    "long " * 5000,
]
VERDICTS = [
    "TRUE",
    "true\n",
    " True",
    "TRUE",
    "FALSE",
    "false ",
    "yes",
    "1",
    "TRUE.",
    "\xa0TRUE",
    None,
]
LOOKUP_REPLIES = [
    '[{"curie": "A:1", "label": "\\u00e9"}, {"curie": "A:1"}, {"label": null, "more": [1]}, {}]',
    '[{"curie": 5, "label": {"a": "b"}}]',
    '[{"Curie": "A:1", "label": "true"}]',
    ' [{"curie": "A:1"}]\n',
    '[{"curie": "A:1"}] Hope this helps.',
    '[{"curie": "A:1"}], [1]',
    '[{"curie": "A:1"}]]',
    '[{"curie": "A:1"}, null]',
    '[{"curie": "A:1"}, "A:2"]',
    "[{'curie': 'A:1'}]",
    '[[{"curie": "A:1"}]]',
    '{"curie": "A:1"}',
    '[{"curie": "A:',
    '"[]"',
    "[]",
    "[ ]",
    "null",
    "",
    None,
]
NORMALIZER_ENTRIES = [
    {"id": {"identifier": "B:1", "label": "b"}},
    {"id": {"identifier": "B:1", "label": 3}},
    {"id": {"identifier": 1, "label": "b"}},
    {"id": {"label": "b"}},
    {"id": "B:1"},
    {"id": None},
    [],
    None,
]
ENTRY = '{"drug": "d", "disease": "e", "context": [{"stage": "I", "a.b": null}, {}, {"": "x"}]}'
CONTEXT_REPLIES = [
    ENTRY,
    f"[{ENTRY}, {{}}, {ENTRY}]",
    f" ```json\n[{ENTRY}]\n```\n",
    f"```json{ENTRY}",
    f"```\n{ENTRY}\n```",
    f"{ENTRY} and so on",
    f"[{ENTRY}, null]",
    f"[{ENTRY}, 1]",
    f'[{ENTRY}, {{"drug": 1}}]',
    f'[{ENTRY}, {{"context": {{"a": "b"}}}}]',
    f'[{ENTRY}, {{"context": [{{"a": 1}}]}}]',
    f'[{ENTRY}, {{"context": [null]}}]',
    f'[{{"context": null, "drug": null}}, {ENTRY}]',
    '{"context": [{"stage": "null"}], "more": 1}',
    ENTRY[:-9],
    "None",
    None,
]


def term(number):
    return f"MONDO:{number:07d}"


def ontology_links():
    """Build a 20-edge chain, a diamond, cycles, self-loops and classes with 99 and 100 children."""
    chain = pairwise(range(1, 22))
    diamond = [(1, 22), (22, 23), (22, 24), (23, 25), (24, 25), (25, 26), (22, 26)]
    cycles = [(26, 27), (27, 28), (28, 26), (29, 29), (29, 30), (31, 32), (32, 31)]
    fan_out = [(1, 33), (33, 34), (33, 35), (35, 35)]
    leaves = [(parent, 100 + n) for parent in (34, 35) for n in range(99)]
    return [
        (term(a), term(b)) for a, b in [*chain, *diamond, *cycles, *fan_out, *leaves]
    ]


class _RowFactory:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.disease_ids = [term(n) for n in [*range(1, 37), 100]] + ["HP:1", "DOID:2"]
        self.drug_ids = [
            f"{prefix}:{n}" for prefix in ("CHEBI", "RXCUI", "UNII") for n in range(5)
        ]
        inexact_names = [
            "fev",
            "acute fe",
            "type 1",
            "feverizh",
            "xlinkad palsi",
            "acute  fever",
            "zzz",
        ]
        self.diseases = [self.phrase(DISEASE_WORDS) for _ in range(25)] + inexact_names
        self.drugs = [self.phrase(DRUG_WORDS) for _ in range(10)] + [
            "alf",
            "gamazolle",
            "???",
        ]
        self.texts = [
            f"For {self.pick(self.diseases)}, {self.pick(self.diseases)} ({n})."
            for n in range(40)
        ]
        self.lexicon = [
            *(
                self.entry("disease", self.disease_ids, DISEASE_WORDS)
                for _ in range(50)
            ),
            *(self.entry("drug", self.drug_ids, DRUG_WORDS) for _ in range(20)),
            *((term(n), "fever", "Fever", "disease") for n in range(1, 41)),
            ("HP:1", "x-linked palsy", "X-linked palsy", "disease"),
            ("HP:1", "feverish", "feverish", "disease"),
            ("HP:1", "none", None, "disease"),
            ("HP:1", "dashes", "--", "disease"),
            ("UNII:1", "gammazole", "gammazole", "drug"),
            ("GENE:1", "zzz", "zzz", "gene"),
        ]

    def phrase(self, words):
        return " ".join(self.random.choices(words, k=self.pick([1, 2, 2, 3])))

    def entry(self, entity_type, ids, words):
        return self.pick(ids), self.pick(words), self.phrase(words), entity_type

    def sometimes_odd(self, values):
        return self.pick(EDGE_CASE_TEXTS if self.random.random() < 0.25 else values)

    def instant(self):
        """Return a timestamp near a month boundary to expose time zone bugs."""
        month_start = NEW_YEAR.replace(month=self.pick([2, 7, 7, 8, 10]))
        return month_start + timedelta(
            seconds=self.pick([-3600, -0.000001, 0, 59.5, 60, 1800])
        )

    def disease_list(self):
        items = [
            *self.diseases,
            "",
            " None",
            "ERROR",
            "error",
            "fever (preventative)",
            "a \nb",
        ]
        delimited = "|".join(self.random.choices(items, k=3))
        return self.pick([delimited] * 12 + ["None", "LLM EXTRACTION ERROR", None, "|"])

    def answers(self):
        for key in (
            sha256_hex(text)
            for text in self.texts + EDGE_CASE_TEXTS
            if text is not None
        ):
            yield "indication", key, self.disease_list()
            yield "contraindication", key, self.disease_list()
            items = (self.disease_list() or "non-therapeutic").split("|")
            yield "bracket_list", key, f"{items}\xa0"
            yield "context", key, self.pick(CONTEXT_REPLIES)
        entities = [
            ("disease", self.diseases, self.disease_ids),
            ("drug", self.drugs, self.drug_ids),
        ]
        for entity_type, names, ids in entities:
            labels = sorted(
                {
                    label
                    for _, label, _, row_type in self.lexicon
                    if row_type == entity_type
                }
            )
            for name in map(clean, names):
                yield f"choose_{entity_type}", name, self.pick(
                    [*ids, "NONE"]
                ) + self.pick(["", "\n"])
                yield from (
                    (task, name, self.pick(VERDICTS))
                    for task in ("allergen", "diagnostic")
                )
                for task in (f"verify_{entity_type}", "sufficient"):
                    yield from (
                        (task, f"{name}|{label}", self.pick(VERDICTS))
                        for label in labels
                    )
                for curie in ids:
                    yield "propose", f"{name}|{curie}", self.pick(
                        [curie, " HP:1", "GENE:1", "NONE", None]
                    )
        yield from (
            ("lookup_drug", f"n{n}", reply) for n, reply in enumerate(LOOKUP_REPLIES)
        )
        yield from (
            ("normalize", f"B:{n}", reply) for n, reply in enumerate(LOOKUP_REPLIES)
        )
        for n, entry in enumerate(NORMALIZER_ENTRIES):
            yield "normalize", f"A.B['{n}']", json.dumps(
                {"other": entry, f"A.B['{n}']": entry}
            )

    def replies(self):
        answers = [answer for answer in self.answers() if self.random.random() < 0.95]
        answers += [answer for answer in self.answers() if self.random.random() < 0.3]
        rows = [
            (
                n,
                task,
                request,
                self.pick(["ok"] * 9 + ["error"]),
                response,
                self.instant(),
                latency,
            )
            for n, (task, request, response) in enumerate(answers)
            for latency in [self.pick([None, 0, n, 2**31 - 1])]
        ]
        return self.random.sample(rows + rows[::7], len(rows + rows[::7]))

    def source_and_relation(self):
        return self.pick(["FDA", "EMA", "PMDA"]), self.pick(
            ["indication", "indication", "contraindication"]
        )

    def passage(self, index):
        ingredient_sets = [
            "set()",
            "{'B', 'A'}",
            "{'A', 'B', 'A', ''}",
            "['a',  'É']",
            "{}",
        ]
        drug = self.sometimes_odd(self.drugs + ingredient_sets)
        return (
            3 * index,
            *self.source_and_relation(),
            drug,
            self.sometimes_odd(self.texts),
            self.instant(),
        )

    def linked_row(self, index):
        return (
            2**40 - 7 * index,
            *self.source_and_relation(),
            self.sometimes_odd([*self.drugs, "{'A', 'B'}"]),
            self.pick(self.drug_ids[:5] * 5 + FAILED_IDS),
            self.sometimes_odd(DRUG_WORDS),
            self.sometimes_odd([clean(name) for name in self.diseases]),
            self.pick(self.disease_ids + FAILED_IDS),
            self.sometimes_odd(DISEASE_WORDS),
            self.sometimes_odd(self.texts[:2]),
            self.instant(),
        )

    def equivalences(self):
        ids = self.disease_ids + self.drug_ids
        mappings = [
            (curie, self.pick([curie] * 6 + [self.pick(ids), None]))
            for curie in ids[1:]
        ]
        chain = pairwise([*(f"OLD:{n}" for n in range(20)), "NEW:1", "NEW:1"])
        cycle = pairwise([*(f"LOOP:{n}" for n in range(7)), "LOOP:3"])
        edges = [*mappings, *chain, *cycle, ("LOST:1", "LOST:2"), ("LOST:2", "LOST:3")]
        return [
            (curie, target, self.pick([f"for {curie}", None]))
            for curie, target in edges
        ]

    def label_archive(self, archive_id):
        codes = (documents.INDICATIONS, documents.CONTRAINDICATIONS)
        sections = [
            documents.section(code, escape(self.pick([*self.texts, ""])))
            for code in codes
        ]
        content = documents.make_label_zip(
            *sections, ingredients=[self.pick(self.drugs)]
        )
        return (
            archive_id,
            "folder",
            f"{archive_id % 12}.zip",
            self.instant(),
            content[: self.pick([None] * 5 + [40])],
        )

    def approval_file(self, file_id):
        records = [
            (self.pick([*self.drugs, None]), self.pick([*self.texts, None]))
            for _ in range(25)
        ]
        if file_id % 2:
            return file_id, "PMDA", "approvals.csv", documents.make_pmda_csv(*records)
        statuses = ["Authorised"] * 4 + ["Refused", "Withdrawn", None]
        rows = [
            (self.pick(["Human"] * 5 + ["human"]), self.pick(statuses), *record)
            for record in records
        ]
        return file_id, "EMA", "approvals.xlsx", documents.make_ema_workbook(*rows)


def make_edge_case_tables(seed=7):
    factory = _RowFactory(seed)
    pick = factory.pick
    drugs = [*factory.drug_ids[:4], None]
    diseases = [*factory.disease_ids, None]
    subclass_edges = [
        (child, "biolink:subclass_of", parent) for parent, child in ontology_links()
    ]
    out_of_scope_edges = [
        ("HP:1", "biolink:subclass_of", term(1)),
        (term(36), "biolink:related_to", term(1)),
    ]
    categories = ["biolink:Disease"] * 6 + ["biolink:Gene", None]
    return {
        "label_archives": [factory.label_archive(n) for n in range(40)],
        "approval_files": [factory.approval_file(n) for n in range(4)],
        "drug_overrides": [
            (
                n,
                pick(["EMA", "PMDA"]),
                pick([*factory.drugs[:5], None]),
                pick(drugs),
                pick(["curated", None]),
            )
            for n in range(12)
        ],
        "passages": [factory.passage(n) for n in range(300)],
        "replies": factory.replies(),
        "lexicon": factory.lexicon + factory.lexicon[::5],
        "equivalences": factory.equivalences(),
        "ontology_nodes": [
            (term(n), pick(categories), pick([f"name {n}"] * 4 + [None]))
            for n in range(3, 50)
        ],
        "ontology_edges": subclass_edges + subclass_edges[::3] + out_of_scope_edges,
        "curated_lists": [
            (
                pick(["drug", "disease"]),
                pick([*diseases, "OLD:1", "OLD:2"]),
                factory.sometimes_odd(["alfa", "ALFA"]),
            )
            for _ in range(120)
        ],
        "linked_rows": [factory.linked_row(n) for n in range(400)],
        "graph_edges": [
            (pick(["graph_a", "graph_b"]), pick(drugs), pick(diseases))
            for _ in range(60)
        ],
    }
