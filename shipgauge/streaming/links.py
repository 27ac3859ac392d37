"""Streaming join that links deployments to incidents as soon as both have arrived.

All observations are used, valid or not. A record observed with two creation times is matched under
both.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery

from shipgauge.functions.times import day_of, days_around
from shipgauge.operators.incident_links import incident_pairs
from shipgauge.parallel import run_in_parallel
from shipgauge.schemas import DEPLOYMENTS, INCIDENT_LINKS, INCIDENTS, TableSpec
from shipgauge.sources.files import ScratchDir, scratch_space
from shipgauge.sources.warehouse import Table, Warehouse
from shipgauge.streaming.runner import POLL_INTERVAL, MicroBatch, start


def _build_state_spec(table: TableSpec, *id_columns: str) -> TableSpec:
    columns = (*id_columns, "created_at")
    fields = tuple(map(table.field, columns))
    return TableSpec(
        f"link_state/{table.name}", fields, columns, "created_at", fixed_date=True
    )


_SEEN_DEPLOYMENTS = _build_state_spec(DEPLOYMENTS, "deployment_id", "repository")
_SEEN_INCIDENTS = _build_state_spec(INCIDENTS, "repository", "issue_number")


def _find_unseen_rows(
    state_table: Table, df: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, list[date]]:
    """Return the distinct rows of ``df`` that are not yet in ``state_table``, and their dates."""
    metrics = {"days": collect_set(day_of("created_at"))}
    unseen_df, observed = scratch.save_observed(
        state_table.missing(df.distinct()), metrics
    )
    return unseen_df, observed["days"]


def _link_batch(warehouse: Warehouse, batch: MicroBatch, scratch: ScratchDir) -> None:
    deployment_state, incident_state = map(
        warehouse.table, (_SEEN_DEPLOYMENTS, _SEEN_INCIDENTS)
    )
    (new_deployments, deployment_days), (new_incidents, incident_days) = (
        run_in_parallel(
            warehouse.spark,
            lambda: _find_unseen_rows(
                deployment_state, batch.rows(DEPLOYMENTS), scratch
            ),
            lambda: _find_unseen_rows(incident_state, batch.rows(INCIDENTS), scratch),
        )
    )
    stored_incidents = incident_state.read(days_around(deployment_days, after=1))
    stored_deployments = deployment_state.read(days_around(incident_days, before=1))
    pairs = incident_pairs(
        new_deployments, stored_incidents.unionByName(new_incidents)
    ).unionByName(incident_pairs(stored_deployments, new_incidents))
    # Write the links before updating the state tables, so a replayed batch cannot miss any.
    warehouse.table(INCIDENT_LINKS).insert_missing(scratch.save(pairs))
    run_in_parallel(
        warehouse.spark,
        lambda: deployment_state.append(new_deployments),
        lambda: incident_state.append(new_incidents),
    )


def link_incidents(
    warehouse: Warehouse,
    deployments: DataFrame,
    incidents: DataFrame,
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Append each linked pair to ``INCIDENT_LINKS`` exactly once, however late either side arrives.

    Join state is stored in date-partitioned tables. A batch reads only its own and adjacent dates.
    """

    def process_batch(batch: MicroBatch) -> None:
        with scratch_space(warehouse.spark) as scratch:
            _link_batch(warehouse, batch, scratch)

    streams = {
        DEPLOYMENTS: deployments.select(_SEEN_DEPLOYMENTS.columns),
        INCIDENTS: incidents.select(_SEEN_INCIDENTS.columns),
    }
    return start(warehouse, "links", streams, process_batch, every)
