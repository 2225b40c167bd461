"""Runs one corpus operator from Parquet files to a new folder, or fits and saves a model."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from orderstrata.llm import (
    bpe,
    decontamination,
    html_text,
    language,
    line_dedup,
    near_duplicates,
    quality,
    sharding,
    token_counts,
    toxicity,
)
from orderstrata.llm.model_files import load_model, save_model
from orderstrata.session import build_session

Arguments = argparse.Namespace
Command = Callable[[DataFrame, Arguments], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Nothing is overwritten: a result's folder must not exist yet."""
    args = _build_parser().parse_args(argv)
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    args.command(spark.read.parquet(args.input), args)


def _fit_html(pages: DataFrame, args: Arguments) -> None:
    """Learn the weights of words and tags from labelled pages, and save them."""
    save_model(pages.sparkSession, html_text.fit_weights(pages), args.output)


def _fit_languages(docs: DataFrame, args: Arguments) -> None:
    """Learn the languages from the documents that have a lang, and save the model."""
    save_model(docs.sparkSession, language.fit_languages(docs), args.output)


def _fit_toxicity(docs: DataFrame, args: Arguments) -> None:
    """Learn a toxicity classifier from the voters and any labels, and save it."""
    labels = docs.sparkSession.read.parquet(args.labels) if args.labels else None
    save_model(docs.sparkSession, toxicity.fit_toxicity(docs, labels), args.output)


def _extract(pages: DataFrame, args: Arguments) -> None:
    """Replace each page's html by its main text."""
    weights = load_model(pages.sparkSession, html_text.Weights, args.model)
    html_text.with_main_text(pages, weights).drop("html").write.parquet(args.output)


def _languages(docs: DataFrame, args: Arguments) -> None:
    """Add each document's language, its score, and the spans of all its languages."""
    model = load_model(docs.sparkSession, language.LanguageModel, args.model)
    language.with_language(docs, model).write.parquet(args.output)


def _toxicity(docs: DataFrame, args: Arguments) -> None:
    """Add each document's toxicity, from 0 to 1."""
    model = load_model(docs.sparkSession, toxicity.ToxicityModel, args.model)
    toxicity.with_toxicity(docs, model).write.parquet(args.output)


def _quality(docs: DataFrame, args: Arguments) -> None:
    """Remove each host's boilerplate lines, and add statistics and verdicts."""
    quality.with_quality(docs, host=args.host).write.parquet(args.output)


def _dedup_lines(docs: DataFrame, args: Arguments) -> None:
    """Delete the blocks of lines that an earlier document has, and drop the emptied documents."""
    line_dedup.drop_duplicate_blocks(docs).write.parquet(args.output)


def _dedup(docs: DataFrame, args: Arguments) -> None:
    """Keep one document of each group of near copies."""
    similarity = near_duplicates.Similarity(args.shingle_words, args.min_percent)
    near_duplicates.drop_near_duplicates(docs, similarity).write.parquet(args.output)


def _decontaminate(docs: DataFrame, args: Arguments) -> None:
    """Drop the documents that hold a copy of a benchmark item."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    decontamination.drop_contaminated(docs, benchmark).write.parquet(args.output)


def _encode(docs: DataFrame, args: Arguments) -> None:
    """Replace each text by its byte-level BPE token ids."""
    bpe.with_tokens(docs, bpe.Vocabulary.load(args.ranks)).drop("text").write.parquet(
        args.output
    )


def _decode(encoded: DataFrame, args: Arguments) -> None:
    """Add the bytes that each row's token ids stand for."""
    bpe.with_decoded(encoded, bpe.Vocabulary.load(args.ranks)).write.parquet(
        args.output
    )


def _count_tokens(docs: DataFrame, args: Arguments) -> None:
    """Add each document's number of tokens."""
    token_counts.with_token_counts(docs, args.tokenizer).write.parquet(args.output)


def _shard(docs: DataFrame, args: Arguments) -> None:
    """Write the documents as stable, balanced shards, and show their sizes."""
    sizes = sharding.write_shards(sharding.with_shards(docs, args.shards), args.output)
    sizes.sort("shard").show(args.shards)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderstrata.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_").replace("_", "-")
        summary = command.__doc__
        added = commands.add_parser(name, help=summary, description=summary)
        added.add_argument("input", help="Parquet files")
        added.add_argument("output", help="folder for the result or the model")
        added.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
        added.set_defaults(command=command)
        return added

    add(_fit_html)
    add(_fit_languages)
    add(_fit_toxicity).add_argument(
        "--labels", help="Parquet files with doc_id and toxic"
    )
    for command in (_extract, _languages, _toxicity):
        add(command).add_argument(
            "--model", required=True, help="folder of the saved model"
        )
    add(_quality).add_argument(
        "--host", default="source", help="the column that names the host"
    )
    add(_dedup_lines)
    dedup = add(_dedup)
    usual = near_duplicates.Similarity()
    dedup.add_argument("--shingle-words", type=int, default=usual.shingle_words)
    dedup.add_argument("--min-percent", type=int, default=usual.min_percent)
    add(_decontaminate).add_argument(
        "--benchmark", required=True, help="with item_id and text"
    )
    for command in (_encode, _decode):
        add(command).add_argument("--ranks", required=True, help="a .tiktoken file")
    add(_count_tokens).add_argument(
        "--tokenizer", required=True, help="a .json or .model file"
    )
    add(_shard).add_argument("--shards", type=int, required=True)
    return parser
