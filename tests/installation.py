"""A minimal local deployment for running loads in tests."""

from sluice.loading.audit import AuditLog
from sluice.loading.control_tables import ControlTables
from sluice.loading.transformations import Transformer
from sluice.loading.workflow import Workflow
from sluice.schemas import CONFIG, DEPENDENCIES, STATUS_LOG
from sluice.sources.database import Database
from tests.support import create_df, reopen_database, rows, write_input_file

OPEN = '["fine"]'
CLOSED = '["fine", "broken"]'
UNREPORTED = '["unheard_of"]'


class LocalDeployment:
    """A minimal deployment in a local folder, with a loader that records its calls."""

    def __init__(self, spark, folder):
        self.spark, self.calls = spark, []
        self.silver = Database(spark, f"{folder}/silver")
        self.audit = AuditLog(Database(spark, f"{folder}/control"))
        self.meters = folder / "meters.parquet"
        write_input_file(
            self.meters, "bronze_meters", [(n, n % 2, "insert") for n in range(3)]
        )
        self.loaders = {"copy_meters": self._copy_meters}
        self.reports = [("fine", "Completed"), ("broken", "Failed")]

    def _copy_meters(self, request):
        self.calls.append(request.target)
        request.silver.replace(request.target, request.bronze("meters"))

    def workflow(self, *targets, timeout=1000, **options):
        """Build a workflow from (name, sources, type, logic) target tuples.

        A target without a type gets no config row.
        """
        control = ControlTables(
            create_df(self.spark, DEPENDENCIES, [target[:2] for target in targets]),
            create_df(
                self.spark, CONFIG, [(t[0], None, *t[2:]) for t in targets if t[2:]]
            ),
            create_df(self.spark, STATUS_LOG, self.reports),
        )
        transformer = Transformer(
            self.silver, {"meters": str(self.meters)}, self.loaders, timeout
        )
        return Workflow(control, self.audit, transformer, **options)

    def audited(self):
        return rows(self.audit.read(), "table_name", "load_status")

    def reopen(self):
        """Reopen the databases from disk to simulate a process restart."""
        self.silver, self.audit = reopen_database(self.silver), AuditLog(
            reopen_database(self.audit.database)
        )


def copied(name, sources=OPEN):
    return (name, sources, "Notebook", "/jobs/copy_meters")
