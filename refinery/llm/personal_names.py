"""Reference data for personal names: given names, titles, syllables and gendered suffixes."""

import unicodedata

# Common given names by script and gender. Names that are also common words are excluded.
_RAW_GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): "alice amelia ana anna barbara camille carmen charlotte chloé claire "
    "elena elizabeth emily emma fatima hannah helen ingrid isabel jane jennifer jessica julia "
    "karen katrin laura linda lisa lucía margaret maria maría marie mary monika nancy nathalie "
    "olivia patricia petra priya sabine sarah sofia sophie susan ursula",
    (
        "LATIN",
        "male",
    ): "ahmed alejandro andreas andrew antonio bob carlos charles daniel david "
    "diego edward françois george hans henry jacques james javier john josé joseph juan jürgen "
    "kevin klaus louis luis matthew michael miguel nicolas oliver pablo paul peter pierre richard "
    "robert stefan steven thomas tom william wolfgang",
    (
        "CYRILLIC",
        "female",
    ): "анна дарья екатерина елена ирина мария наталья ольга светлана татьяна",
    (
        "CYRILLIC",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил николай "
    "павел сергей",
    ("GREEK", "female"): "άννα βασιλική γεωργία δήμητρα ελένη κατερίνα μαρία σοφία",
    (
        "GREEK",
        "male",
    ): "αλέξανδρος γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος",
}
GIVEN_NAMES = {category: names.split() for category, names in _RAW_GIVEN_NAMES.items()}
KIND_OF_GIVEN_NAME = {
    name: category for category, names in GIVEN_NAMES.items() for name in names
}

# Honorifics by gender.
_TITLES = {
    "female": "mrs ms miss madame mme frau señora sra госпожа κυρία",
    "male": "mr monsieur herr señor sr господин κύριος",
    "unknown": "dr prof",
}
GENDER_OF_TITLE = {
    title: gender for gender, titles in _TITLES.items() for title in titles.split()
}

# Consonants and vowels used to generate synthetic names.
CONSONANTS_AND_VOWELS = {
    "LATIN": ("bcdfghklmnprstvw", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстф", "аеиоу"),
    "GREEK": ("βγδζθκλμνπρστφχ", "αεηιο"),
}

# Gendered surname suffixes, and suffixes for synthetic given names.
SURNAME_ENDINGS = tuple(
    "ová ova ska ski ова ева ина ская ов ев ин ский ος ης ας ου".split()
)
GIVEN_ENDINGS = {
    ("LATIN", "female"): "a",
    ("LATIN", "male"): "o",
    ("CYRILLIC", "female"): "а",
    ("CYRILLIC", "male"): "ий",
    ("GREEK", "female"): "α",
    ("GREEK", "male"): "ος",
}


def script_of(char: str) -> str:
    return unicodedata.name(char, "UNNAMED").split()[0]
