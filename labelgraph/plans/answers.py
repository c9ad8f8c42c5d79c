"""Set up responders backed by the input call log or its index, and the job's own response stores."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from labelgraph.operators.call_log import CALL_KEYS, get_latest_answers
from labelgraph.operators.calling import Backend, CallPolicy
from labelgraph.operators.enrichment import Responder
from labelgraph.operators.questions import Prompts
from labelgraph.schemas import LONG, STRING, struct
from labelgraph.sources.bucketed import BucketedTable
from labelgraph.sources.folders import Inputs, Outputs
from labelgraph.sources.stored import stamp

ANSWERS_SCHEMA = struct(task=STRING, request=STRING, reply_id=LONG, response=STRING)

# Name services are passed as either a backend or a responder with its own log and call policy.
Services = Backend | Responder


def _index(outputs: Outputs) -> BucketedTable:
    return BucketedTable(
        outputs.spark, outputs.path("answer_index"), ANSWERS_SCHEMA, CALL_KEYS
    )


def _fingerprint_log(inputs: Inputs) -> str:
    log_stamp = stamp(inputs.spark, inputs.path("replies"))
    return hashlib.sha256(repr(log_stamp).encode()).hexdigest()[:12]


def index_answers(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Return a bucketed index of the input log's latest answers, building it if missing or stale."""
    index = _index(outputs)
    fingerprint = _fingerprint_log(inputs)
    if fingerprint not in index.names():
        index.write(get_latest_answers(inputs["replies"]), fingerprint)
    return index.read(fingerprint)


def create_model_responder(
    inputs: Inputs,
    outputs: Outputs,
    backend: Backend | None = None,
    policy: CallPolicy = CallPolicy(),
    prompts: Prompts | None = None,
) -> Responder:
    """Create a responder that writes to the `replies` output and uses the answer index if current."""
    index = _index(outputs)
    is_current = (
        index.names() and (fingerprint := _fingerprint_log(inputs)) in index.names()
    )
    answers = index.read(fingerprint) if is_current else None
    return Responder(
        inputs["replies"], backend, outputs.path("replies"), policy, prompts, answers
    )


def create_service_responder(
    inputs: Inputs,
    outputs: Outputs,
    services: Services | None,
    policy: CallPolicy = CallPolicy(),
) -> Responder | None:
    """Wrap a backend in a responder that writes to `service_replies`. Return a responder or None as is."""
    if services is None or isinstance(services, Responder):
        return services
    return Responder(
        inputs["replies"], services, outputs.path("service_replies"), policy
    )
