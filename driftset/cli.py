"""Make machine-learning datasets from a catalogue of labelled particle images."""

from __future__ import annotations

import argparse
import inspect
import logging
import posixpath
from collections.abc import Callable, Sequence
from pathlib import Path

from driftset.catalogue import Catalogue
from driftset.plans.archive import archive_release
from driftset.plans.build import STAGES, build_dataset
from driftset.plans.dataset import Dataset
from driftset.plans.extract import extract_projects
from driftset.plans.finalise import Release
from driftset.plans.load import load_release
from driftset.plans.projects import build_project_datasets, project_settings
from driftset.plans.sweep import sweep_orphans
from driftset.queries import all_queries
from driftset.runtime import tidying_up
from driftset.session import get_session
from driftset.settings import DatasetSettings
from driftset.sources.folders import Folder
from driftset.sources.responses import Responses, import_responses
from driftset.sources.sheet import read_sheet
from driftset.sources.vault import FolderVault, Vault, WebVault, resolve_vault
from driftset.sources.versions import VersionedTable
from driftset.streaming.jobs import STREAMS, stream_job

logger = logging.getLogger(__name__)


def _build_catalogue(args: argparse.Namespace) -> Catalogue:
    catalogue = Catalogue(get_session(), args.tables)
    if saved := getattr(args, "responses", None):
        quarantine = args.folder / "orig_bad_responses.parquet"
        return catalogue.with_objects(
            import_responses(Responses(get_session(), saved), quarantine)
        )
    return catalogue


def _settings(path: str) -> DatasetSettings:
    try:
        return DatasetSettings.from_toml(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_vault(args: argparse.Namespace) -> Vault | None:
    if args.vault and args.vault_url:
        return resolve_vault(args.vault, args.vault_url)
    if args.vault and not args.vault.exists():
        raise FileNotFoundError(f"the vault {args.vault.uri} is not mounted")
    if args.vault_url:
        return WebVault(args.vault_url)
    return FolderVault(args.vault) if args.vault else None


def build(args: argparse.Namespace) -> None:
    """Make or update one dataset and publish a release of it."""
    catalogue = (
        _build_catalogue(args).relabelled() if args.relabel else _build_catalogue(args)
    )
    sheet = read_sheet(catalogue.spark, args.sheet, schema=None) if args.sheet else None
    dataset = Dataset(catalogue.spark, args.folder)
    settings = args.settings
    if args.project is not None:
        settings = project_settings(catalogue, args.project, settings)
    build_dataset(
        catalogue, dataset, settings, args.stages, vault=_build_vault(args), sheet=sheet
    )


def extract(args: argparse.Namespace) -> None:
    """Extract every project into a folder of its own."""
    extract_projects(_build_catalogue(args), args.folder, args.settings.compression)


def projects(args: argparse.Namespace) -> None:
    """Make one dataset per project, each under its row of project_settings."""
    build_project_datasets(
        _build_catalogue(args), args.folder, _build_vault(args)
    ).show()


def archive(args: argparse.Namespace) -> None:
    """Pack a dataset's latest release into tar files."""
    dataset = Dataset(get_session(), args.folder)
    release = Release(dataset.spark, dataset.releases.current())
    name = args.name or posixpath.basename(args.folder.path)
    archive_release(release, args.output, name, args.megabytes << 20).index().show(
        truncate=False
    )


def load(args: argparse.Namespace) -> None:
    """Check a dataset's tar files and load labels, features and pixels into one table."""
    table = load_release(get_session(), args.archives, args.name, args.output)
    logger.info("loaded %d objects", table.count())


def orphans(args: argparse.Namespace) -> None:
    """List a dataset's class folders, and record every image that no object points to."""
    dataset = Dataset(get_session(), args.folder)
    wanted = dataset.measurements.read().filter("error is null")
    dataset.orphans.write(sweep_orphans(dataset.folder, wanted))
    dataset.orphans.read().show(truncate=False)


def follow(args: argparse.Namespace) -> None:
    """Run a streaming job, going on from where it last stopped in that folder."""
    job = stream_job(args.stream, _build_catalogue(args), args.folder, args.settings)
    if args.once:
        job.catch_up().show()
    else:
        job.start(args.interval).awaitTermination()


def query(args: argparse.Namespace) -> None:
    """Run one ready-made report or job, and show or store its result."""
    result = all_queries()[args.name](get_session(), args.tables)
    if args.output:
        table = VersionedTable(result.sparkSession, args.output)
        table.write(result)
        logger.info("wrote %s", table.current().uri)
    else:
        result.show()


def queries(_args: argparse.Namespace) -> None:
    """List the ready-made reports and jobs."""
    for name, function in all_queries().items():
        print(f"{name:28}{inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "tables": {
            "required": True,
            "help": "folder of the catalogue's Parquet tables",
        },
        "folder": {
            "required": True,
            "type": Folder,
            "help": "folder that the job works in",
        },
        "settings": {
            "type": _settings,
            "default": DatasetSettings(),
            "help": "TOML file",
        },
        "responses": {
            "type": Folder,
            "help": "saved answers, in place of catalogue_objects",
        },
        "vault": {
            "type": Folder,
            "help": "folder of originals, in place of vault_files",
        },
        "vault-url": {"help": "web store of originals, used if no vault is mounted"},
    }
    parser = argparse.ArgumentParser(prog="driftset", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable[[argparse.Namespace], None], *shared: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in shared:
            command.add_argument(f"--{name}", **options[name])
        return command

    command = add(
        build, "tables", "folder", "settings", "responses", "vault", "vault-url"
    )
    command.add_argument(
        "--sheet", type=Folder, help="CSV export, in place of grouping_sheet"
    )
    command.add_argument(
        "--project", type=int, help="build it under its project_settings"
    )
    command.add_argument(
        "--relabel", action="store_true", help="apply label_changes first"
    )
    command.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)

    add(extract, "tables", "folder", "settings", "responses")
    add(projects, "tables", "folder", "vault", "vault-url")

    command = add(archive, "folder")
    command.add_argument(
        "--output", required=True, type=Folder, help="folder for the tar files"
    )
    command.add_argument(
        "--megabytes", type=int, default=1024, help="most content per file"
    )
    command.add_argument(
        "--name", help="folder that they unpack to; by default the dataset's"
    )

    command = add(load)
    command.add_argument(
        "--archives", required=True, type=Folder, help="folder of the tar files"
    )
    command.add_argument("--name", required=True, help="folder that they unpack to")
    command.add_argument(
        "--output", required=True, type=Folder, help="a .parquet table"
    )

    add(orphans, "folder")

    command = add(follow, "tables", "folder", "settings")
    command.add_argument("stream", choices=STREAMS)
    command.add_argument("--once", action="store_true", help="stop after catching up")
    command.add_argument(
        "--interval", default="1 minute", help="how often to look for input"
    )

    command = add(query, "tables")
    command.add_argument("name", choices=all_queries(), metavar="NAME")
    command.add_argument(
        "--output", type=Folder, help="a .parquet, .csv, .csv.gz or .tsv table"
    )

    add(queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("driftset").setLevel(logging.INFO)
    try:
        with tidying_up():
            args.run(args)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
