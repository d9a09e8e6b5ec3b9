"""Built-in query templates for common fraud questions, included in every phrasebook."""

from typing import NamedTuple

NUMBER_SLOT = "<number>"
_STOP_WORDS = (
    "show me list find give which what are is the a an that have has with of in by"
)


class StandardQuestion(NamedTuple):
    """A query template with the required (`cues`) and `optional` keywords used to match a question to it."""

    target: str
    query: str
    cues: str
    optional: str

    def words(self) -> tuple[list[str], list[str]]:
        """Return the required keywords (most selective first) and the optional keywords, including stop words."""
        return self.cues.split(), f"{self.optional} {_STOP_WORDS}".split()


STANDARD_QUESTIONS = [
    StandardQuestion(
        "sql",
        "SELECT customer_id, name, country, flagged_count, pct_flagged FROM gold_customer_features"
        f" ORDER BY pct_flagged DESC, customer_id LIMIT {NUMBER_SLOT}",
        "top customers flag rate",
        "highest fraud",
    ),
    StandardQuestion(
        "sql",
        "SELECT merchant_id, name, category, flag_rate FROM gold_merchant_risk"
        f" WHERE flag_rate > {NUMBER_SLOT} ORDER BY flag_rate DESC, merchant_id",
        "merchants flag rate above",
        "fraud percent and their they category categories",
    ),
    StandardQuestion(
        "sql",
        "SELECT account_id, dormancy_days, balance_velocity FROM gold_account_features"
        f" WHERE dormancy_days > {NUMBER_SLOT} AND balance_velocity >= 100 ORDER BY balance_velocity DESC, account_id",
        "dormant accounts days high velocity",
        "been for more than over but had transaction before going quiet",
    ),
    StandardQuestion(
        "cypher",
        "MATCH (a:Account)-[:TRANSACTED_WITH]->(b:Account)-[:TRANSACTED_WITH]->(c:Account)-[:TRANSACTED_WITH]->(a)"
        " WHERE a <> b AND b <> c RETURN a.account_id, b.account_id, c.account_id LIMIT 20",
        "ring money",
        "circular transaction patterns where does go flow flows between accounts",
    ),
    StandardQuestion(
        "cypher",
        "MATCH (a:Account)-[:TRANSACTED_WITH]->(b:Account)-[:TRANSACTED_WITH]->(c:Account) WHERE a <> c"
        " WITH b, count(DISTINCT a) AS payers, count(DISTINCT c) AS payees WHERE payers >= 3 AND payees >= 3"
        " RETURN b.account_id, payers, payees ORDER BY payers + payees DESC LIMIT 20",
        "intermediaries accounts",
        "act as receiving sending money from to many and others",
    ),
    StandardQuestion(
        "cypher",
        "MATCH (p:Customer)-[:OWNS]->(a:Account)-[:TRANSACTED_WITH]->(b:Account)<-[:OWNS]-(q:Customer)"
        " WHERE p.country <> q.country"
        " RETURN p.name, p.country, a.account_id, b.account_id, q.name, q.country LIMIT 20",
        "border cross flows",
        "transaction money where sender and receiver different countries",
    ),
]
