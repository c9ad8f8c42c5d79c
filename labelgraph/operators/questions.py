"""Prompt templates and request definitions for language model and name service calls.

A question uses column expressions over the input DataFrame to define the `task` and `request` that
key its response in the call log, and the `prompt` to send if no response is logged yet.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, when

from labelgraph.functions import ColumnOrName, as_column
from labelgraph.functions.identifiers import pair_key
from labelgraph.functions.text import sha256_hex, has_text, render_template
from labelgraph.schemas import CONTRAINDICATION, ENTITY_TYPES, INDICATION, RELATIONS

# Prompt templates keyed by task.
Prompts = Mapping[str, str]

BRACKET_LIST = "bracket_list"
CONTEXT = "context"
CUSTOM_PROMPT = "prompt"
DRUG_TAGS = {"is_allergen": "allergen", "is_diagnostic_agent": "diagnostic"}

CONTEXT_QUALIFIERS = (
    "previous_history",
    "patient_type",
    "stage",
    "coadministration",
    "mutation",
    "mutation_type",
    "additional_details",
)

_PIPE_LIST_INSTRUCTION = (
    "Reply with their names separated by '|' and nothing else, or with None."
)
_VERDICT_INSTRUCTION = "Reply with one word, TRUE or FALSE."
_ID_INSTRUCTION = "Reply with the identifier alone, or with NONE if none fits."

PROMPTS = {
    INDICATION: (
        "Which diseases does this passage explicitly say that the drug treats? Leave out uses in "
        f"diagnosis, imaging, allergy tests and procedures. {_PIPE_LIST_INSTRUCTION}\n\n{{text}}"
    ),
    CONTRAINDICATION: (
        "With which diseases does this passage explicitly forbid the drug? Leave out allergy to "
        f"the drug and interactions with other drugs. {_PIPE_LIST_INSTRUCTION}\n\n{{text}}"
    ),
    BRACKET_LIST: (
        "Which diseases does this {relation} passage name? Reply with a list like ['a', 'b'] and "
        "nothing else. Write ' (preventative)' after a disease that is only prevented.\n\n{text}"
    ),
    CONTEXT: (
        "Describe each indication in this passage as a JSON object with the strings drug and "
        "disease and with context, an array of objects whose keys come from "
        f"{', '.join(CONTEXT_QUALIFIERS)}. Reply with a JSON array of these, or with None."
        "\n\n{text}"
    ),
    "allergen": f"Is '{{name}}' an allergen that is used to test for allergies? {_VERDICT_INSTRUCTION}",
    "diagnostic": f"Is '{{name}}' a tracer, contrast or other diagnostic agent? {_VERDICT_INSTRUCTION}",
    "verify_drug": (
        "Do '{name}' and '{label}' name the same drug? They do not if one lacks an ingredient of "
        f"the other. {_VERDICT_INSTRUCTION}"
    ),
    "verify_disease": f"Do '{{name}}' and '{{label}}' name the same disease? {_VERDICT_INSTRUCTION}",
    "choose_drug": (
        f"Which option is the drug '{{name}}', with all its ingredients? {_ID_INSTRUCTION}\n\n{{menu}}"
    ),
    "choose_disease": f"Which option is the disease '{{name}}'? {_ID_INSTRUCTION}\n\n{{menu}}",
    "propose": (
        "The disease '{name}' was linked to {curie}. Repeat that identifier if it is right, or "
        f"give a better one. {_ID_INSTRUCTION}"
    ),
    "sufficient": (
        "A drug label says '{name}' and the ontology says '{label}'. Does the ontology's term keep "
        f"every detail that matters for treatment? {_VERDICT_INSTRUCTION}"
    ),
    "lookup_drug": "{name}",
    "lookup_disease": "{name}",
    "search_drug": "{name}",
    "search_disease": "{name}",
    "normalize": "{curie}",
    CUSTOM_PROMPT: "{prompt}",
}


class Question(NamedTuple):
    """A per-row request definition. `tasks` lists every value that `task` can take.

    `repeats` indicates whether many rows may share the same request.
    """

    tasks: tuple[str, ...]
    task: Column
    request: Column
    values: Mapping[str, ColumnOrName] = {}
    repeats: bool = True

    def prompt(self, templates: Prompts) -> Column:
        """Render the template for each row's task using `values` and the row's columns."""
        rendered = (
            when(self.task == t, render_template(templates[t], **self.values))
            for t in self.tasks
        )
        return coalesce(*rendered)


def build_task_question(
    task: str, request: ColumnOrName, **values: ColumnOrName
) -> Question:
    """Build a question that uses the same task for every row."""
    return Question((task,), lit(task), as_column(request), values)


def build_entity_type_question(
    action: str, request: ColumnOrName, **values: ColumnOrName
) -> Question:
    """Build a question for distinct names, using the task `{action}_{entity_type}` for each row."""
    tasks = tuple(f"{action}_{entity_type}" for entity_type in ENTITY_TYPES)
    task = concat(lit(f"{action}_"), "entity_type")
    return Question(tasks, task, as_column(request), values, repeats=False)


def build_custom_question(base_prompt: str, value: Column) -> Question:
    """Build a custom question for each non-blank value, keyed by the hash of the full prompt."""
    text = value.cast("string")
    prompt = when(has_text(text), concat(lit(f"{base_prompt}\n\nInput: "), text))
    return build_task_question(CUSTOM_PROMPT, sha256_hex(prompt), prompt=prompt)


def passage_key() -> Column:
    """Return a passage's request key: the SHA-256 hash of `text`, or null if it has no text."""
    return when(has_text("text"), sha256_hex("text"))


def diseases(key_column: str | None = None) -> Question:
    """Which diseases does the passage treat or forbid, as its `relation` says?"""
    return Question(
        RELATIONS, col("relation"), col(key_column) if key_column else passage_key()
    )


def build_disease_list_question(is_bracketed: Column) -> Question:
    """Build a disease list question: bracketed where `is_bracketed`, otherwise pipe-separated."""
    task = when(is_bracketed, BRACKET_LIST).otherwise(INDICATION)
    return Question((BRACKET_LIST, INDICATION), task, passage_key())


def build_same_concept_question(name: str, label: str) -> Question:
    """Build a question asking whether a name and a label refer to the same drug or disease."""
    return build_entity_type_question(
        "verify", pair_key(name, label), name=name, label=label
    )


def sufficiency(name: str = "disease_name", label: str = "disease_label") -> Question:
    """Build a question asking if the ontology label preserves every critical detail of the name."""
    return build_task_question(
        "sufficient", pair_key(name, label), name=name, label=label
    )
