"""Seed words for the clause grammar. Abusive terms are English; others are learned from labels."""

from __future__ import annotations

from bondsieve.llm.clause_grammar import Symbol

# Explicit terms are almost always abusive; ambiguous terms mainly when directed at someone.
EXPLICIT_ABUSE = """
    asshole assholes bastard bastards bitch bitches cretin cretins dickhead dimwit dumbass halfwit
    idiot idiots imbecile imbeciles jackass moron morons motherfucker scum scumbag scumbags
""".split()
AMBIGUOUS_ABUSE = """
    brainless clown clowns coward creep disgusting dumb filth fool fools freak garbage jerk loser
    losers pathetic repulsive stupid trash ugly useless vermin vile worthless
""".split()

# Verbs of violence.
VIOLENCE = "behead butcher hurt kill lynch murder punch rape shoot stab strangle torture".split()

# Function words and punctuation by grammar symbol: English, then German, French and Spanish.
FUNCTION_WORDS = {
    Symbol.TARGET: """
        he he's her him she she's them they they're u ur y'all you you're your yourself yourselves
        dein deine dich dir du euch
        t'es te toi tu vous
        eres ti tú usted ustedes
    """.split(),
    Symbol.SPEAKER: "i i've we we've ich wir j'ai je nous nosotros yo".split(),
    Symbol.THING: "is it's that's the this was das ist c'est est es está".split(),
    Symbol.INTENT: """
        going gonna i'll must shall should wanna want we'll will would werde vais voy
    """.split(),
    Symbol.NEGATION: """
        ain't aren't cannot didn't doesn't don't hardly isn't neither never no nobody nor not
        wasn't weren't won't wouldn't
        kein keine keinen nicht nie niemals
        aucun jamais pas
        jamás ningún nunca
    """.split(),
    Symbol.REPORTING: """
        accused alleged called claimed claims quoted reported said says shouted testified told
        tweeted wrote yelled
        behauptete gesagt sagt sagte schrieb
        disait dit écrit
        dice dijo escribió
    """.split(),
    Symbol.FILLER: """
        a absolute all am an are be being complete even ever just really so some such think to
        total totally utter very were
        bist ein eine habe sehr
        êtes très un une
        muy una
    """.split(),
    Symbol.QUOTE: list('"“”„«»'),
    Symbol.PAUSE: list(",:"),
}

# Words that begin a new clause.
CONJUNCTIONS = "although because but however whereas".split()
