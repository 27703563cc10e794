"""Detect person names in text, including names that are not in any gazetteer.

Consecutive capitalised words form a candidate, which is scored on its context and word suffixes. Known names raise the
score but are not required. Once a name is detected, its parts are also matched elsewhere in the same text: on their
own, in uppercase, or in another Russian grammatical case. Chinese names are detected by surname.
"""

from collections.abc import Iterator, Mapping
from functools import cached_property

import regex

# Common given names that are not also ordinary words, by gender and script.
GIVEN_NAMES = {
    ("female", "latin"): (
        "alice amelie anna barbara carmen catherine charlotte claire elena elizabeth emily emma hannah isabel jane"
        " jennifer jessica julia karen laura linda lisa lucia margaret maria marie mary monika olivia patricia sarah"
        " sofia sophie susan ursula"
    ).split(),
    ("male", "latin"): (
        "andrew antonio carlos charles daniel david diego george hans henry jacques james javier john josé joseph"
        " juan klaus louis luis manuel matthew michael miguel pablo paul pedro peter pierre richard robert stefan"
        " thomas william wolfgang"
    ).split(),
    (
        "female",
        "cyrillic",
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
    (
        "male",
        "cyrillic",
    ): "александр алексей андрей борис дмитрий иван михаил николай павел сергей".split(),
    ("female", "greek"): "άννα βασιλική γεωργία ελένη κατερίνα μαρία".split(),
    ("male", "greek"): "ανδρέας γιάννης γιώργος δημήτρης κώστας νίκος".split(),
}

# Honorifics, mapped to the gender they imply.
TITLES = {
    **dict.fromkeys("Mr Herr Herrn Monsieur Señor Sr Господин Κύριος".split(), "male"),
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta Госпожа Κυρία".split(),
        "female",
    ),
    **dict.fromkeys("Dr Prof".split(), "neutral"),
}

NAME_KINDS = ("female_name", "male_name", "neutral_name", "surname")

# The most common Chinese family names.
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑梁谢宋唐许韩冯邓曹彭曾肖田董袁潘蒋蔡杜叶程苏魏吕丁張劉陳楊黃趙吳孫"

# Matches the grammatical case suffix of a Russian name.
CASE_ENDING = regex.compile(
    r"(?<=\p{Cyrillic}{2})(?:ого|ому|ая|ую|[иое]й|[оеыи]м|[аяыиеуюйь])?$"
)

# Stop words and common sentence starters in English, German, French, Spanish, Russian and Greek.
_ARTICLES = set(
    "the a an this that our der die das ein eine im am le les un une el los las una".split()
)
_COMMON_WORDS = _ARTICLES | set(
    "and but or if so as at by in of on to for from with when while after before then later now here there today"
    " yesterday however also he she it we they you i his her their my will may can do is was not no yes all some"
    " one two three four five ten first second last many more most other each every"
    " und aber mit von zu auf für ist nicht den et en de du des la dans pour que y con por para"
    " и в на с но по из это вчера сегодня потом ο η το και σε με για χθες".split()
)
# Words indicating that a candidate names something other than a person, such as a place or an organization.
_NON_PERSON_WORDS = set(
    "street road avenue lane boulevard drive square bridge river lake mount island city county state states kingdom"
    " republic union new san saint north south east west university college school institute hospital museum church"
    " bank company corporation group inc ltd gmbh foundation association council court party times news press"
    " license licence public national international united general act law war cup day week"
    " monday tuesday wednesday thursday friday saturday sunday".split()
)
_CUES_BEFORE = set(
    "by dear hi hello named called contact ask asked told met thanks thanked signed cc from with mit von avec par con"
    " por уважаемый уважаемая зовут от με από τον την του της ο η".split()
)
_CUES_AFTER = set(
    "said says told wrote writes asked replied added died who sagte schrieb dit dijo сказал сказала пишет είπε".split()
)
_NAME_ENDING = regex.compile(
    r"(?:s[eo]n|[sc]k[iy]|ska|[oe]va?|vi[cć]h?|enko|escu|ez|[ie]ni|[ei]lli|etti|mann|berg|stein|yan|oğlu|moto|mura"
    r"|[оеё]ва?|ина?|ск(?:ий|ая)|енко|вич|вна|[οό]πο[υύ]λο[ςυ]|[άί][κδ]ης?|[ίά]δου|ίου)$|^(?:mc|o['’])"
)
_NOUN_ENDING = regex.compile(
    r"(?:[st]ion|ment|ness|ity|ing|ics|ogy|ism|ship|ware|[ae]nce|ical|nal|ous|ed|ung|heit|keit|schaft|ción|idad|ция)s?$"
)
_FEMALE_ENDING = regex.compile(r"(?:a|ine|elle|ette|[ая]|[αάηή])$")
_MALE_ENDING = regex.compile(r"(?:[^aeiy\P{Latin}]|[бвгдклмнпрстй]|ς)$")

# Feature weights for scoring a candidate, and the minimum score to accept it as a name.
_TITLE, _KNOWN_WORD, _HINT = 4, 2, 1
_AFTER_ARTICLE = -2
_NOUN_LIKE = -1
_ORDINARY_WORD = -1
_NAME_SCORE_THRESHOLD = 2
_MAX_NAME_WORDS = 4
_CONTEXT_CHARS = 24

_WORD = r"\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]*+){0,3}+"
_CAPITALISED = regex.compile(rf"\b{_WORD}")
_LOWER_CASE = regex.compile(r"\b\p{Ll}[\p{L}\p{M}]*+")
_CANDIDATE = regex.compile(
    rf"\b(?P<word>{_WORD})(?:(?:(?<=\b\p{{Lu}}|\b(?:{'|'.join(TITLES)}))\.)?"
    rf" (?:(?P<particle>van der|van|von|del|di|da|bin|al) )?(?P<word>{_WORD}))++"
)
_INVERTED_NAME = regex.compile(rf"\b({_WORD}), ({_WORD})(?! \p{{Lu}})")
_NAME_PREFILTER = regex.compile(
    r"\b\p{Lu}[\p{L}\p{M}]*+[.,]? (?:[a-z]{2,3} ){0,2}\p{Lu}"
)
_HAN = regex.compile("[一-鿿]")
_HAN_NAME = regex.compile(
    rf"(?:(?<!\p{{Han}})|(?<=我叫|名叫|作者|记者|联系人))([{HAN_SURNAMES}])(\p{{Han}}{{1,2}}?)"
    r"(?=先生|女士|教授|博士|老师|表示|说|(?<!先生|女士|教授|博士|老师)(?!\p{Han}))"
)
_WORD_BEFORE = regex.compile(r"(?r)(\p{L}+):? \Z")
_WORD_AFTER = regex.compile(r",? (\p{L}+)")
_GIVEN_NAME_KINDS = {
    name: f"{gender}_name"
    for (gender, _), names in GIVEN_NAMES.items()
    for name in names
}


def find_names(
    text: str, gazetteer: Mapping[str, str]
) -> Iterator[tuple[int, int, str, str]]:
    """Yield ``(start, end, kind, value)`` for each part of a name. ``gazetteer`` maps additional lowercase names to
    their kinds."""
    for match in (
        _HAN_NAME.finditer(text) if not text.isascii() and _HAN.search(text) else ()
    ):
        yield *match.span(1), "surname", match[1]
        yield *match.span(2), "neutral_name", match[2]
    if _NAME_PREFILTER.search(text):
        yield from _NameDetector(text, gazetteer).mentions()


class _NameDetector:
    def __init__(self, text: str, gazetteer: Mapping[str, str]) -> None:
        self._text, self._gazetteer = text, gazetteer

    def mentions(self) -> Iterator[tuple[int, int, str, str]]:
        """Yield name mentions, resolving each word to the first detected name that contains the word or its stem."""
        entities_by_word = {}
        entities_by_stem = {}
        confirmed_starts = set()
        for start, word, kind in sorted([*self._in_candidates(), *self._inverted()]):
            entities_by_word.setdefault(
                word,
                entities_by_stem.setdefault(CASE_ENDING.sub("", word), (kind, word)),
            )
            confirmed_starts.add(start)
        for match in _CAPITALISED.finditer(self._text) if confirmed_starts else ():
            word, start = match[0].lower(), match.start()
            entity = entities_by_word.get(word) or entities_by_stem.get(
                CASE_ENDING.sub("", word)
            )
            if entity and (
                start in confirmed_starts
                or not (self._opens_sentence(start) and self._is_ordinary(word))
            ):
                yield start, match.end(), *entity

    def _in_candidates(self) -> Iterator[tuple[int, str, str]]:
        for candidate in _CANDIDATE.finditer(self._text):
            words, gender = (
                list(zip(candidate.starts("word"), candidate.captures("word"))),
                None,
            )
            if title_indices := [
                i for i, (_, word) in enumerate(words) if word in TITLES
            ]:
                gender, words = (
                    TITLES[words[title_indices[-1]][1]],
                    words[title_indices[-1] + 1 :],
                )
            elif len(words[0][1]) > 1 or self._text[words[0][0] + 1] == " ":
                words = words[self._leads_in(words[0][1].lower(), len(words)) :]
            parts = [(start, word.lower()) for start, word in words if len(word) > 1]
            if not 0 < len(parts) <= _MAX_NAME_WORDS or len(
                {word for _, word in parts}
            ) < len(parts):
                continue
            has_initial_or_particle = len(parts) < len(words) or bool(
                candidate["particle"]
            )
            if (gender or len(words) > 1) and self._score(
                words, candidate.end(), bool(gender), has_initial_or_particle
            ) >= _NAME_SCORE_THRESHOLD:
                *given_names, (start, surname) = parts
                yield from (
                    (offset, name, self._known(name) or _given_kind(name, gender))
                    for offset, name in given_names
                )
                yield start, surname, self._known(surname) or "surname"

    def _inverted(self) -> Iterator[tuple[int, str, str]]:
        """Yield the parts of names in "Surname, Given" format where the given name is known."""
        for match in _INVERTED_NAME.finditer(self._text, overlapped=True):
            surname = match[1].lower()
            given_name = match[2].lower()
            is_given_name = (self._known(given_name) or "surname") != "surname"
            if is_given_name and not (
                self._is_ordinary(surname)
                or surname in _CUES_BEFORE | _NON_PERSON_WORDS
            ):
                yield match.start(1), surname, self._known(surname) or "surname"
                yield match.start(2), given_name, self._known(given_name)

    def _score(
        self,
        words: list[tuple[int, str]],
        end: int,
        has_title: bool,
        has_initial_or_particle: bool,
    ) -> int:
        text, start = self._text, words[0][0]
        parts = [word.lower() for _, word in words if len(word) > 1]
        if (
            not has_title
            and not self._known(parts[0])
            and not _NON_PERSON_WORDS.isdisjoint(parts)
        ):
            return 0
        prev_word, next_word = _WORD_BEFORE.search(
            text, max(start - _CONTEXT_CHARS, 0), start
        ), _WORD_AFTER.match(text, end)
        prev_word, next_word = (
            match[1].lower() if match else "" for match in (prev_word, next_word)
        )
        mid_sentence_caps = [
            offset
            for offset, word in words
            if not word.isupper() and not self._opens_sentence(offset)
        ]
        is_signature = (
            text[start - 1 : start] in "\n"
            and not text[end : end + _CONTEXT_CHARS].strip()
            and bool(mid_sentence_caps)
        )
        n_hints = (
            len(mid_sentence_caps)
            + has_initial_or_particle
            + is_signature
            + (prev_word in _CUES_BEFORE)
            + (next_word in _CUES_AFTER)
        )
        return (
            _TITLE * has_title
            + _AFTER_ARTICLE * (prev_word in _ARTICLES)
            + _HINT
            * (
                n_hints
                + bool(mid_sentence_caps)
                * sum(bool(_NAME_ENDING.search(part)) for part in parts)
            )
            + sum(
                _KNOWN_WORD if self._known(part) else self._doubt(part)
                for part in parts
            )
        )

    def _doubt(self, word: str) -> int:
        return _NOUN_LIKE * bool(
            _NOUN_ENDING.search(word)
        ) + _ORDINARY_WORD * self._is_ordinary(word)

    def _leads_in(self, word: str, n_words: int) -> bool:
        """Return whether a candidate's first word is capitalised only because it starts the sentence."""
        return (
            word in _COMMON_WORDS
            or word in _CUES_BEFORE
            or n_words > 2
            and self._is_ordinary(word)
        )

    def _known(self, word: str) -> str | None:
        return self._gazetteer.get(word) or _GIVEN_NAME_KINDS.get(word)

    def _is_ordinary(self, word: str) -> bool:
        return (
            word in _COMMON_WORDS
            or not self._known(word)
            and word in self._lower_case_words
        )

    def _opens_sentence(self, start: int) -> bool:
        left_context = self._text[max(start - _CONTEXT_CHARS, 0) : start].rstrip(
            " \t\"'“‘«("
        )
        return left_context[-1:] in ".!?\n\r"

    @cached_property
    def _lower_case_words(self) -> set[str]:
        """The text's lowercase words, excluding email addresses and URLs, where names are also written in lowercase."""
        plain_tokens = (
            token
            for token in self._text.split()
            if "@" not in token and "/" not in token
        )
        return set(_LOWER_CASE.findall(" ".join(set(plain_tokens))))


def _given_kind(name: str, gender: str | None) -> str:
    if gender in (None, "neutral"):
        gender = (
            "female"
            if _FEMALE_ENDING.search(name)
            else "male" if _MALE_ENDING.search(name) else "neutral"
        )
    return f"{gender}_name"
