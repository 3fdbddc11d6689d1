"""Common person names and honorifics by script and role, used for both name detection and surrogate generation."""

_SURNAMES = {
    "Latin": "Baker Becker Bernard Carter Castro Dubois Fischer Foster Garcia Hughes Keller Lambert Moreno Morris "
    "Navarro Novak Parker Rossi Schmidt Silva Turner Wagner Walker Weber",
    "Cyrillic": "Волков Егоров Зайцев Козлов Лебедев Морозов Никитин Новиков Орлов Павлов Смирнов Соколов",
    "Greek": "Αντωνόπουλος Βλάχος Γιαννόπουλος Δημόπουλος Ζερβάκος Λαμπρόπουλος Νικολόπουλος Παπαδόπουλος",
}

# English place-name elements. Each stem and ending pair adds a surname, which makes surrogate collisions rare.
_SURNAME_STEMS = "Ash Brad Brook Clay Craw Dun Fair Glen Hal Hart Kings Lang Lind Mil Oak Pem Rad Shel Stan Thorn Whit"
_SURNAME_ENDINGS = "bourne bridge bury by combe croft dale field ford gate ham ley more ton wick wood worth"
_COMPOUND_SURNAMES = [
    stem + ending
    for stem in _SURNAME_STEMS.split()
    for ending in _SURNAME_ENDINGS.split()
]

NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Isabel Jane Julia "
    "Laura Linda Lucía Maria Marie Mary Olivia Priya Sarah Sophie Susan".split(),
    (
        "Latin",
        "male",
    ): "Ahmed Antonio Carlos Daniel David George Hans James Javier John José Juan Klaus Luis Lukas "
    "Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William".split(),
    ("Latin", "surname"): _SURNAMES["Latin"].split() + _COMPOUND_SURNAMES,
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Cyrillic", "surname"): _SURNAMES["Cyrillic"].split(),
    ("Cyrillic", "female surname"): [
        f"{name}а" for name in _SURNAMES["Cyrillic"].split()
    ],
    (
        "Greek",
        "female",
    ): "Αγγελική Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
    ("Greek", "surname"): _SURNAMES["Greek"].split(),
    ("Greek", "female surname"): [
        f"{name[:-1]}υ" for name in _SURNAMES["Greek"].split()
    ],
}

# Regex patterns for honorifics, keyed by implied gender.
TITLES = {
    "female": r"Mrs\.?|Ms\.?|Miss|Frau|Madame|Mme\.?|Señora|Sra\.|Госпожа|Κυρία",
    "male": r"Mr\.?|Herrn?|Monsieur|Señor|Sr\.|Господин|Κύριος",
    "any": r"Dr\.?|Prof\.?",
}

# Regex patterns for self-introductions and for particles that may precede a surname.
INTRODUCTIONS = r"[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo|[Мм]еня зовут|[Μμ]ε λένε"
PARTICLES = r"van(?: de[nr]?)?|von(?: der)?|de(?: la)?|del|da|di|du|dos|bin|ibn"

# Feminine surname suffixes in Russian and Greek.
FEMALE_SURNAME = r"(?:ова|ева|ёва|ина|ая|ου|ού|[ηήαά])$"


def given_names(gender: str) -> list[str]:
    return [
        name for (_, role), names in NAMES.items() if role == gender for name in names
    ]
