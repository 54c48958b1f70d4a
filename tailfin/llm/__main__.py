"""``python -m tailfin.llm``: run an operator from the command line on a directory of corpus tables."""

import sys

from tailfin.cli import main
from tailfin.llm.exact_dedup import exact_duplicate_report
from tailfin.llm.licences import licence_report
from tailfin.llm.main_text import page_texts
from tailfin.llm.mixing import mixing_report
from tailfin.llm.near_dedup import near_duplicate_report
from tailfin.llm.packing import packing_plan
from tailfin.llm.quality_classifier import quality_score_report
from tailfin.llm.quality_rules import quality_rule_report
from tailfin.llm.toxicity import toxicity_report
from tailfin.llm.warc import archive_pages

COMMANDS = (
    archive_pages,
    page_texts,
    quality_rule_report,
    quality_score_report,
    toxicity_report,
    licence_report,
    exact_duplicate_report,
    near_duplicate_report,
    mixing_report,
    packing_plan,
)

if __name__ == "__main__":
    sys.exit(main(commands=COMMANDS))
