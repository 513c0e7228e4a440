"""A weighted grammar for detecting abusive clauses, composed of five finite-state transducers.

The input is the sequence of token classes for a text's words and punctuation. The grammar emits an
insult or threat token for each complete match, flagged and down-weighted if it is negated or in
reported speech. At the end of each clause it emits whether the clause targets a person. Sentences
are processed independently, so a quotation counts as reported speech only up to its first full
stop.
"""

from enum import IntEnum
from functools import cache, reduce
from typing import NamedTuple

from evenkeel.llm.transducers import Arc, TransitionTables, Transducer

Kind = IntEnum(
    "Kind",
    "WORD ABUSE INTENSIFIER VIOLENCE INTENT TARGET EARLY_TARGET NEGATION REPORT QUOTE PAUSE STOP "
    "INSULT THREAT",
    start=0,
)

# Closed word classes in English, German, French and Spanish, one line per language.
# EARLY_TARGET holds object pronouns that can precede their verb; English has none.
CLASS_WORDS = {
    Kind.INTENSIFIER: """absolute bloody complete damn fucking such total utter
        totaler verdammte verdammter
        espèce gros sale
        maldita maldito pedazo""",
    Kind.VIOLENCE: """beat destroy hurt kill murder shoot stab strangle
        erschießen töte töten umbringen
        buter frapper tue tuer
        golpear matar mataré mato""",
    Kind.INTENT: """going gonna ll shall should will
        werde werden
        allons vais
        vamos voy""",
    Kind.TARGET: """her him them you your yourself
        dir du
        toi tu
        eres tú usted""",
    Kind.EARLY_TARGET: """dich euch
        te vous
        os""",
    Kind.NEGATION: """ain aren cannot didn doesn don isn never no nobody not wasn weren wouldn
        kein keine nicht niemals
        jamais pas
        nadie nunca""",
    Kind.REPORT: """called calls claimed quoted said says shouted told wrote
        nannte sagte schrieb
        dit écrit traité
        dijo escribió llamó""",
    Kind.PAUSE: """although because but
        aber sondern weil
        mais
        pero porque""",
}
CLASS_MARKS = {Kind.STOP: ".!?\n", Kind.PAUSE: ",;:", Kind.QUOTE: '"“”„«»'}

# Number of words in the scope of a negation.
NEGATION_WINDOW = 4

# Maximum distance in words from an early target to its verb, and from a verb to its target.
VERB_REACH, TARGET_REACH = 3, 2

INTENSIFIED = 1.5
UNANNOUNCED = 0.4
NEGATED = 0.1
REPORTED = 0.25
UNTARGETED = 0.45

_CLAUSE_ENDS = (Kind.PAUSE, Kind.STOP)
_MATCH_KINDS = (Kind.INSULT, Kind.THREAT)
_TARGET_KINDS = (Kind.TARGET, Kind.EARLY_TARGET)


class Token(NamedTuple):
    kind: Kind
    negated: bool = False
    reported: bool = False
    targeted: bool = False


class _ThreatState(NamedTuple):
    """The state of a partial threat match. A clause-initial verb is treated as an imperative."""

    announced: bool = False
    opening: bool = False
    aimed_for: int = 0
    armed_for: int = 0


def _insult_transition(is_primed: bool, token: Token) -> Arc:
    """Emit an insult for an abusive word, up-weighted after an intensifier or abusive word."""
    if token.kind == Kind.ABUSE:
        return Arc(True, Token(Kind.INSULT), INTENSIFIED if is_primed else 1.0)
    return Arc(token.kind == Kind.INTENSIFIER, token)


def _threat_transition(state: _ThreatState, token: Token) -> Arc:
    """Emit a threat for a violent verb with a person as its object, shortly before or after it."""
    if token.kind in (*_CLAUSE_ENDS, Kind.QUOTE):
        return Arc(_ThreatState(opening=True), token)
    is_verb = token.kind == Kind.VIOLENCE
    is_target = token.kind in _TARGET_KINDS
    has_intent = (
        state.announced or token.kind == Kind.INTENT or (is_verb and state.opening)
    )
    if (is_verb and state.aimed_for) or (is_target and state.armed_for):
        return Arc(
            _ThreatState(), Token(Kind.THREAT), 1.0 if has_intent else UNANNOUNCED
        )
    verb_window = (
        VERB_REACH if token.kind == Kind.EARLY_TARGET else max(state.aimed_for - 1, 0)
    )
    target_window = TARGET_REACH if is_verb else max(state.armed_for - 1, 0)
    return Arc(
        _ThreatState(has_intent, aimed_for=verb_window, armed_for=target_window), token
    )


def _negation_transition(words_left: int, token: Token) -> Arc:
    """Flag and down-weight matches in the ``NEGATION_WINDOW`` after a negation, within a clause."""
    if token.kind == Kind.NEGATION:
        return Arc(NEGATION_WINDOW, token)
    next_words_left = 0 if token.kind in _CLAUSE_ENDS else max(words_left - 1, 0)
    if words_left and token.kind in _MATCH_KINDS:
        return Arc(next_words_left, token._replace(negated=True), NEGATED)
    return Arc(next_words_left, token)


def _reported_speech_transition(state: str, token: Token) -> Arc:
    """Flag and down-weight matches in quotations and reported speech.

    The scope of a reporting verb is the rest of its sentence, or the quotation that follows it.
    """
    transitions = {
        ("direct", Kind.REPORT): "reporting",
        ("direct", Kind.QUOTE): "quoting",
        ("reporting", Kind.QUOTE): "quoting",
        ("quoting", Kind.QUOTE): "direct",
        (state, Kind.STOP): "direct",
    }
    if state != "direct" and token.kind in _MATCH_KINDS:
        return Arc(state, token._replace(reported=True), REPORTED)
    return Arc(transitions.get((state, token.kind), state), token)


def _target(is_targeted: bool, token: Token) -> Arc:
    """At the end of a clause, weight the whole clause by whether it targets a person."""
    if token.kind in _CLAUSE_ENDS:
        return Arc(
            False,
            token._replace(targeted=is_targeted),
            1.0 if is_targeted else UNTARGETED,
        )
    return Arc(is_targeted or token.kind in (*_TARGET_KINDS, Kind.THREAT), token)


CASCADE = (
    Transducer(False, _insult_transition),
    Transducer(_ThreatState(opening=True), _threat_transition),
    Transducer(0, _negation_transition),
    Transducer("direct", _reported_speech_transition),
    Transducer(False, _target),
)


@cache
def grammar() -> TransitionTables:
    """Compose and compile the cascade. Inputs are ``Kind`` values; ``STOP`` resets the state."""
    alphabet = [Token(kind) for kind in Kind if kind not in _MATCH_KINDS]
    return reduce(Transducer.then, CASCADE).compiled(alphabet)
