"""The seven-page golden corpus and its expected values (pages made up for the tests)."""

GOLDEN_DUMP = [
    "<page><title>Alpha</title><revision><text>spark builds the index and spark ranks pages: "
    "[[beta]] [[Beta|again]] [[Gamma#History]] [[Nowhere]]</text></revision></page>",
    "<page><title>Beta</title><revision><comment>see [[Alpha]]</comment><text>the graph links to "
    "[[gamma]] while spark reads an index of every single page in this corpus</text></revision></page>",
    "<page><title>Delta</title><revision><text>the lonely graph [[Nowhere]]</text></revision></page>",
    "<page><title>Epsilon</title><revision><text/></revision></page>",
    "<page><title>Eta</title><revision><text>ran</text></revision><revision><text>ks last</text>"
    "</revision></page>",
    '<page><title>Gamma</title><revision><text xml:space="preserve">  Spark &amp; the café link '
    "[[Gamma]] and [[alpha]] in one graph</text></revision></page>",
    "<page><title>Zeta</title><revision><text>index index index index [[Delta]] [[#top]]</text>"
    "</revision></page>",
]

FINAL_RANKS = {
    "Gamma": 0.344003272,
    "Alpha": 0.268088268,
    "Beta": 0.192173265,
    "Delta": 0.074705420,
    "Epsilon": 0.040343259,
    "Eta": 0.040343259,
    "Zeta": 0.040343259,
}
FIRST_ROUND = {
    "Gamma": 0.235374150,
    "Alpha": 0.194897959,
    "Beta": 0.154421769,
    "Delta": 0.194897959,
    "Epsilon": 0.073469388,
    "Eta": 0.073469388,
    "Zeta": 0.073469388,
}

SEARCHES = {
    "spark": [("Alpha", 0.255821222), ("Beta", 0.091689949)],
    "Spark": [("Gamma", 0.290716491)],
    "spark index": [("Alpha", 0.336523832), ("Beta", 0.149539866), ("Zeta", 0.048578124)],
    "spark spark": [("Alpha", 0.511642444), ("Beta", 0.183379899)],
    "the": [("Alpha", 0.0), ("Beta", 0.0), ("Delta", 0.0), ("Gamma", 0.0)],
    "absent": [],
    "absent graph": [("Gamma", 0.103555303), ("Beta", 0.057849917), ("Delta", 0.022488572)],
}

# Kept ordinals and snippet offsets (one token before the hit) for "spark index".
SNIPPETS = {
    "Alpha": ([0, 3, 5], [0, 13, 23]),
    "Beta": ([6, 9], [29, 47]),
    "Zeta": ([0, 1, 2], [0, 0, 6]),
}
