"""Words and patterns by which credentials, street addresses and names of people are recognised.

``CANDIDATES`` gives, by kind, what may lead in a candidate (it is not part of the span) and the
pattern of the lead and the candidate. ``LABELERS`` gives, by kind, three pairs of patterns: a
labeler votes for a candidate when the first is found, and against it when the second is. They
are searched in the text before the candidate, the sign ``SEEN``, and the candidate.
"""

from __future__ import annotations

SEEN = "\x1f"

# Words that announce a credential.
_SECRET = (
    r"(?:password|passwd|passphrase|passcode|pwd|pin|secret|token|credential|api[_\x20-]?key"
    r"|(?:access|private|secret|auth)[_\x20-]?key|contraseña|senha|passwort|kennwort|mot\x20de\x20passe)"
)
_SECRET_LEAD = (
    rf"(?<![A-Za-z0-9])(?=[A-Za-z])(?i:{_SECRET})(?:_[A-Za-z0-9_]{{1,20}})?[\"']?\s{{0,3}}"
    r"(?:=>|:=|[=:]|(?:is|es|ist|est|é)(?=\s))\s{0,3}[\"']?"
)
_SECRET_VALUE = (
    r"(?:(?<=\")[^\"\n]++(?=\")|(?<=')[^'\n]++(?=')|[^\s\"'&]*[^\s\"'&.,;:!?)\]}])"
)
_MIXED_RUN = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,}+"

# Words before digests and identifiers, and words that say something about a credential.
_DIGEST = (
    r"commit|sha-?[0-9]*|md5|hash|digest|checksum|revision|blob|etag|uuid|guid|isbn|version|build"
)
_ABOUT = (
    r"required|optional|incorrect|correct|invalid|valid|expired|missing|wrong|empty|unknown|changed"
    r"|reset|null|none|true|false|yes|no|not|the|a|an|string|str|text|obligatoria|incorrecta"
    r"|obrigatória|incorreta|erforderlich|falsch|ungültig|obligatoire|incorrect"
)

_CAPITAL = r"\p{Lu}[\p{L}'’-]{0,30}\p{Ll}(?!\p{L})"
_PARTICLE = r"(?:de\x20la|de|da|do|dos|del|la|van\x20der|van|von|zu|di|bin|al|le|du)"

# Kinds of street: those that name little else, and those that are common words too.
_STREET = (
    r"(?:Street|Road|Avenue|Lane|Boulevard|Terrace|Crescent|Drive|Rd|Ave|Blvd|Calle|Avenida|Paseo"
    r"|Rua|Travessa|Rue|Piazza)"
)
_MAYBE_STREET = r"(?:St|Ln|Dr|Court|Square|Way|Place|Close|Plaza|Praça|Via|Allée)"
_GERMAN_STREET = r"\p{Lu}[\p{L}-]{1,40}?(?:straße|strasse|str\.|gasse|allee|platz|weg|damm)"
_ADDRESS = (
    rf"(?<![\p{{L}}\p{{N}}.,])[0-9]{{1,5}}[A-Za-z]?,?\x20(?:{_CAPITAL}\.?\x20){{1,4}}?(?:{_STREET}|{_MAYBE_STREET})(?!\p{{L}})"
    rf"|(?<!\p{{L}})(?:{_STREET}|{_MAYBE_STREET})(?:\x20(?:{_PARTICLE}|{_CAPITAL})){{1,6}},?\x20(?:n[º°.]\x20?)?[0-9]{{1,5}}(?!\p{{N}})"
    rf"|(?<!\p{{L}}){_GERMAN_STREET}\x20[0-9]{{1,4}}(?!\p{{N}})[a-z]?(?!\p{{L}})"
)

_TITLE = r"(?:Mrs|Mr|Ms|Miss|Dr|Prof|Sir|Sra|Sr|Señora|Señor|Senhora|Senhor|Herr|Frau|Mme|Monsieur|Madame)"
# Capitalised words that stand before a name without being part of it.
_NAME_LEAD = (
    r"(?:(?:Dear|Hello|Hi|Hey|Contact|Call|Ask|Email|Meet|By|From|To|Signed|Regards|Sincerely|Name|Author"
    r"|Patient|Customer|Employee|Querido|Querida|Hola|Caro|Cara|Liebe|Lieber|Hallo|Cher|Chère|Bonjour"
    r"|The|This|That|In|On|At|And|But|Or|If|When|For|With|As|It|We|He|She|They|My|Our|Is|Was"
    r"|Der|Die|Das|Ein|Eine|Und|Im|Am|Mit|Von|El|La|Los|Las|Un|Una|En|Y|Con|Le|Les|Une|Et|Dans"
    r"|O|A|Os|As|Um|Uma|Em|E|Com)[\x20:,]++)*+"
)
_NAME = (
    rf"(?:{_TITLE}\.?\x20)?(?:\p{{Lu}}\.\x20?){{0,2}}{_CAPITAL}(?:\x20(?:{_PARTICLE}\x20)?(?:\p{{Lu}}\.|{_CAPITAL})){{0,3}}"
)
_TWO_WORDS = r"(?=\p{Lu}[\p{L}'’.-]*+\x20?(?:\p{Ll}{2,3}\x20){0,2}\p{Lu})"

# Common given names in the languages of the texts.
_GIVEN = "|".join("""
James Mary John Patricia Robert Jennifer Michael Linda David Elizabeth William Barbara Richard Susan
Joseph Jessica Thomas Sarah Charles Karen Daniel Nancy Matthew Lisa Anthony Margaret Mark Sandra Paul
Emily Steven Emma Andrew Olivia George Alice Peter Jane Henry Kate
José María Juan Carmen Antonio Ana Carlos Laura Luis Isabel Miguel Lucía Javier Elena Pedro Marta Jorge
João Maria Francisco Fernanda Paulo Juliana Lucas Beatriz Rafael Camila
Hans Anna Klaus Ursula Wolfgang Monika Jürgen Petra Stefan Sabine Andreas Julia Lukas Lena Felix Sophie
Jean Marie Pierre Nathalie Michel Isabelle Philippe Catherine Nicolas Camille
Mohammed Fatima Ahmed Aisha Wei Li Raj Priya Yuki Olga Ivan Natalia
""".split())

# Capitalised words of places, firms, and the calendar: not parts of people's names.
_NO_NAME = (
    r"(?:Street|Road|Avenue|Lane|University|College|School|Institute|Bank|Company|Inc|Ltd|GmbH|Corp"
    r"|City|County|State|States|United|New|North|South|East|West|River|Lake|Mount|Park|Museum|Church"
    r"|January|February|March|April|June|July|August|September|October|November|December"
    r"|Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday|License|Licence|Software|Foundation)"
)

# Each pattern begins with a cheap look at one character, as most places can start no candidate.
CANDIDATES: dict[str, tuple[str | None, str]] = {
    "credential": (_SECRET_LEAD, rf"(?=[A-Za-z0-9])(?<![A-Za-z0-9])(?:{_SECRET_LEAD}{_SECRET_VALUE}|{_MIXED_RUN})"),
    "address": (None, rf"(?=[0-9\p{{Lu}}])(?:{_ADDRESS})"),
    "name": (_NAME_LEAD, rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}@/_-]){_NAME_LEAD}{_TWO_WORDS}{_NAME}"),
}

_HEX = r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})"
_UUID = r"[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}"

LABELERS: dict[str, tuple[tuple[str, str], ...]] = {
    # kind: what votes for and against by form, by known words, and by what stands before
    "credential": (
        (rf"(?s)\x1f(?!{_HEX}$)(?:(?=[^0-9]*+[0-9])(?=[^A-Za-z]*+[A-Za-z]).{{6}}|[0-9]{{4,8}}$|\S{{16}})",
         rf"\x1f(?:{_UUID}$|[$<{{\[]|https?:|[A-Za-z_.]++[(\[])"),
        (rf"(?i){_SECRET}[A-Za-z0-9_]*[\"'\s]*[=:>]+[\"'\s]*\x1f|(?:sk|pk)_(?:live|test)_\x1f|\x1fAKIA[0-9A-Z]{{16}}$",
         rf"(?i)(?:(?<![a-z])(?:{_DIGEST})|_(?:count|limit|size|length|type|id|url|name|hash|file))[\"'\s=:]*\x1f|\x1f(?:{_ABOUT})$"),
        (r"[=:>]\s*[\"']?\x1f|(?i)(?:password|passphrase|passcode|pin|contraseña|senha|passwort|kennwort|passe)"
         r"\s+(?:is|es|ist|est|é)\s+[\"']?\x1f", r"[/#@]\x1f"),
    ),
    "address": (
        (r"\x1f(?!(?:19|20)[0-9]{2}\x20).*[0-9]", r"\x1f(?:19|20)[0-9]{2}\x20"),
        (rf"\x1f(?:.*\x20)?{_STREET}(?!\p{{L}})|(?:straße|strasse|str\.|gasse|allee)\x20[0-9]+[a-z]?$",
         r"(?i)\x1f[0-9]+\x20(?:January|February|March|April|May|June|July|August|September|October|November|December)"),
        (r"(?i)(?:address|lives?|living|visit|ship|deliver|resid\w*|home|office|dirección|domicilio|vive|endereço"
         r"|mora|wohn\w*|adresse|anschrift|habite)(?:\x20\w{1,3}){0,2}[\s:,]*\x1f|\p{L},\s?\x1f", r"[$€£#]\x1f"),
    ),
    "name": (
        (rf"\x1f(?:{_TITLE}\.?\x20|(?:\p{{Lu}}\.\x20?)+\p{{Lu}}|\p{{Lu}}\p{{Ll}}{{2,11}}\x20(?:\p{{Lu}}\.\x20|{_PARTICLE}\x20)?\p{{Lu}}[\p{{L}}'’-]{{2,15}}$)",
         r"(?:ung|heit|keit|schaft|tion|ment|ness|ción|ção)(?:\x20|$)"),
        (rf"\x1f(?:{_TITLE}\.?\x20|(?:{_GIVEN})\x20)", rf"\x1f(?:.*\x20)?{_NO_NAME}(?:\x20|$)"),
        (r"(?i)(?:name|name\x20is|i\x20am|i'm|signed|regards|sincerely|dear|hello|hi|contact|call|ask|meet|author|by"
         r"|patient|customer|employee|called|named|llamo|llama|nombre|chamo|nome|heiße|heißt|appelle|querid[oa]"
         r"|lieber?|chère?)[\s:,-]*\x1f", r"(?i)(?<!\p{L})(?:the|in|at|of|near|im|am|zum|zur)\x20\x1f"),
    ),
}
