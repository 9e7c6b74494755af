"""Command line: run the streaming application, a named job, or the order simulator.

    python -m shopstream pipeline --base-dir s3://bucket/shop --bootstrap-servers broker:9092 [--preview]
    python -m shopstream job kpis --tables /data/shop [--rows 50]
    python -m shopstream produce --tables /data/shop --bootstrap-servers broker:9092 [--rate 1]
    python -m shopstream dashboard --tables /data/shop [--every 5] [--recent 20]
"""

from __future__ import annotations

import argparse
import inspect
import secrets

from shopstream.plans import maintenance, overview, reports, streams, topic
from shopstream.session import build_session

JOB_MODULES = (topic, reports, streams, overview, maintenance)


def _jobs() -> dict:
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "base_dir"]:
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopstream")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("pipeline", help="raw and window sinks on the order topic until stopped")
    run.add_argument("--base-dir", required=True, help="folder for tables and checkpoints")
    run.add_argument("--bootstrap-servers", help="Kafka brokers; without them --topic-path is read")
    run.add_argument("--topic-path", help="file-backed topic folder")
    run.add_argument("--partitions", type=int, help="number of the Kafka topic's partitions")
    run.add_argument("--format", default="parquet", help="table format: parquet or delta")
    run.add_argument("--preview", action="store_true", help="also print the live window preview")
    run.add_argument("--quarantine", action="store_true", help="also keep rejected messages in a table")

    job = sub.add_parser("job", help="run a named job and show its result")
    job.add_argument("name", choices=sorted(_jobs()))
    job.add_argument("--tables", required=True, help="folder holding the tables")
    job.add_argument("--rows", type=int, default=20)

    produce = sub.add_parser("produce", help="publish simulated orders continuously")
    produce.add_argument("--tables", required=True, help="folder holding product_catalog")
    produce.add_argument("--bootstrap-servers", help="Kafka brokers; without them --topic-path is written")
    produce.add_argument("--topic-path")
    produce.add_argument("--checkpoint", required=True)
    produce.add_argument("--rate", type=float, default=1, help="orders per second, or a fraction of one")
    produce.add_argument("--seed", type=int, help="repeat the draws of an earlier run; new ones without it")

    dash = sub.add_parser("dashboard", help="print the dashboard panels every few seconds")
    dash.add_argument("--tables", required=True, help="folder holding the tables")
    dash.add_argument("--app", action="store_true", help="the folder is the pipeline's --base-dir")
    dash.add_argument("--every", type=float, default=5.0, help="seconds between refreshes (3 to 30)")
    dash.add_argument("--recent", type=int, default=20, help="recent orders to show (5 to 100)")
    dash.add_argument("--rounds", type=int, help="stop after this many refreshes")

    args = parser.parse_args(argv)
    if args.command == "dashboard" and not (3 <= args.every <= 30 and 5 <= args.recent <= 100):
        parser.error("--every takes 3 to 30 and --recent takes 5 to 100")
    spark = build_session(app_name=f"shopstream-{args.command}")

    if args.command == "pipeline":
        from shopstream.streaming.pipeline import run_until_any_stops, start_pipeline

        kafka = bool(args.bootstrap_servers)
        options = {"kafka.bootstrap.servers": args.bootstrap_servers} if kafka else {}
        app = start_pipeline(spark, args.base_dir, source_format="kafka" if kafka else "parquet",
                             source_path=args.topic_path, preview=args.preview, fmt=args.format,
                             source_options=options, quarantine=args.quarantine,
                             partitions=None if args.partitions is None else range(args.partitions))
        run_until_any_stops(spark, app.queries)
    elif args.command == "job":
        fn = _jobs()[args.name]
        extra = {"show": True} if "show" in inspect.signature(fn).parameters else {}
        fn(spark, args.tables, **extra).show(args.rows, truncate=False)
    elif args.command == "dashboard":
        def show(panels):
            for name, df in panels.items():
                print(f"== {name}")
                overview.show_all(df)

        overview.refresh_dashboard(spark, args.tables, show, args.every, args.rounds, args.recent, args.app)
    else:
        from shopstream.operators.generate import order_stream
        from shopstream.sources.tables import load_named
        from shopstream.sources.topic import publish_stream

        catalog = load_named(spark, args.tables, "product_catalog")
        orders = order_stream(spark, catalog, secrets.randbits(31) if args.seed is None else args.seed, args.rate)
        if args.bootstrap_servers:
            query = publish_stream(orders, args.checkpoint, "kafka",
                                   **{"kafka.bootstrap.servers": args.bootstrap_servers})
        else:
            query = publish_stream(orders, args.checkpoint, "parquet", args.topic_path)
        query.awaitTermination()


if __name__ == "__main__":
    main()
