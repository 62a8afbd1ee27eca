"""Record contracts of the landed offers.

A contract lists fields with a type and a presence rule:

* ``required``: the key must be present and not JSON null (``x: T``);
* ``present``: the key must be present but may be null (``x: Optional[T]`` with no default);
* ``optional``: the key may be absent or null (``x: Optional[T] = None``).

Rules on a child apply only when its parent object is present and non-null.
Array elements may never be null. Scalar types are ``string``, ``double``,
``long``, ``boolean``, ``timestamp`` and ``url``; containers are ``Obj`` and ``Arr``.
Unknown keys are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Union

REQUIRED, PRESENT, OPTIONAL = "required", "present", "optional"


@dataclass(frozen=True)
class Obj:
    fields: tuple["Fld", ...]


@dataclass(frozen=True)
class Arr:
    element: "FieldType"


FieldType = Union[str, Obj, Arr]


@dataclass(frozen=True)
class Fld:
    name: str
    type: FieldType
    presence: str = OPTIONAL


@dataclass(frozen=True)
class Contract:
    name: str
    fields: tuple[Fld, ...]
    strip: bool = False  # strings are stripped of Unicode white space before checks


def _f(name: str, type_: FieldType, presence: str = OPTIONAL) -> Fld:
    return Fld(name, type_, presence)


def _obj(*fields: Fld) -> Obj:
    return Obj(tuple(fields))


# Adzuna offer, 15 fields.
ADZUNA_OFFER = Contract(
    "adzuna",
    (
        _f("id", "string", REQUIRED),
        _f("title", "string", REQUIRED),
        _f("description", "string", REQUIRED),
        _f("created", "string", REQUIRED),
        _f("location", _obj(_f("display_name", "string", PRESENT), _f("area", Arr("string"), PRESENT))),
        _f("category", _obj(_f("label", "string", PRESENT), _f("tag", "string", PRESENT))),
        _f("company", _obj(_f("display_name", "string", PRESENT))),
        _f("salary_min", "double"),
        _f("salary_max", "double"),
        _f("salary_is_predicted", "boolean"),
        _f("contract_time", "string"),
        _f("contract_type", "string"),
        _f("latitude", "double"),
        _f("longitude", "double"),
        _f("redirect_url", "string"),
    ),
)

# France Travail "light" offer, 9 fields, used by the clean export.
FT_LIGHT_OFFER = Contract(
    "ft_light",
    (
        _f("id", "string", REQUIRED),
        _f("intitule", "string", REQUIRED),
        _f("description", "string"),
        _f("dateCreation", "string"),
        _f("typeContrat", "string"),
        _f("typeContratLibelle", "string"),
        _f("lieuTravail", _obj(_f("libelle", "string", PRESENT))),
        _f("entreprise", _obj(_f("nom", "string", PRESENT))),
        _f("salaire", _obj(_f("libelle", "string", PRESENT))),
    ),
)

_LABEL_REQ = _obj(_f("libelle", "string", REQUIRED), _f("exigence", "string", REQUIRED))

# France Travail full offer, 43 fields, strings stripped.
FT_FULL_OFFER = Contract(
    "ft_full",
    (
        _f("id", "string", REQUIRED),
        _f("intitule", "string", REQUIRED),
        _f("description", "string"),
        _f("dateCreation", "timestamp"),
        _f("dateActualisation", "timestamp"),
        _f(
            "lieuTravail",
            _obj(
                _f("libelle", "string", REQUIRED),
                _f("latitude", "lax_double"),
                _f("longitude", "lax_double"),
                _f("codePostal", "string"),
                _f("commune", "string"),
            ),
        ),
        _f("romeCode", "string"),
        _f("romeLibelle", "string"),
        _f("appellationlibelle", "string"),
        _f(
            "entreprise",
            _obj(
                _f("nom", "string"),
                _f("description", "string"),
                _f("logo", "url"),
                _f("url", "url"),
                _f("entrepriseAdaptee", "boolean"),
            ),
        ),
        _f("typeContrat", "string"),
        _f("typeContratLibelle", "string"),
        _f("natureContrat", "string"),
        _f("experienceExige", "string"),
        _f("experienceLibelle", "string"),
        _f("experienceCommentaire", "string"),
        _f(
            "formations",
            Arr(
                _obj(
                    _f("codeFormation", "string"),
                    _f("domaineLibelle", "string"),
                    _f("niveauLibelle", "string"),
                    _f("commentaire", "string"),
                    _f("exigence", "string"),
                )
            ),
        ),
        _f("langues", Arr(_LABEL_REQ)),
        _f("permis", Arr(_LABEL_REQ)),
        _f("outilsBureautiques", Arr("string")),
        _f(
            "competences",
            Arr(_obj(_f("code", "string"), _f("libelle", "string", REQUIRED), _f("exigence", "string", REQUIRED))),
        ),
        _f(
            "salaire",
            _obj(
                _f("libelle", "string"),
                _f("commentaire", "string"),
                _f("complement1", "string"),
                _f("complement2", "string"),
            ),
        ),
        _f("dureeTravailLibelle", "string"),
        _f("dureeTravailLibelleConverti", "string"),
        _f("complementExercice", "string"),
        _f("conditionExercice", "string"),
        _f("alternance", "boolean"),
        _f(
            "contact",
            _obj(
                _f("nom", "string"),
                _f("coordonnees1", "string"),
                _f("coordonnees2", "string"),
                _f("coordonnees3", "string"),
                _f("telephone", "string"),
                _f("courriel", "string"),
                _f("commentaire", "string"),
                _f("urlRecruteur", "url"),
                _f("urlPostulation", "url"),
            ),
        ),
        _f("agence", _obj(_f("telephone", "string"), _f("courriel", "string"))),
        _f("nombrePostes", "long"),
        _f("accessibleTH", "boolean"),
        _f("deplacementCode", "string"),
        _f("deplacementLibelle", "string"),
        _f("qualificationCode", "string"),
        _f("qualificationLibelle", "string"),
        _f("codeNAF", "string"),
        _f("secteurActivite", "string"),
        _f("secteurActiviteLibelle", "string"),
        _f("qualitesProfessionnelles", Arr(_obj(_f("libelle", "string", REQUIRED), _f("description", "string")))),
        _f("trancheEffectifEtab", "string"),
        _f(
            "origineOffre",
            _obj(
                _f("origine", "string", REQUIRED),
                _f("urlOrigine", "url"),
                _f("partenaires", Arr(_obj(_f("nom", "string"), _f("url", "url"), _f("logo", "url")))),
            ),
        ),
        _f("offresManqueCandidats", "boolean"),
        _f("contexteTravail", _obj(_f("horaires", Arr("string")), _f("conditionsExercice", Arr("string")))),
    ),
    strip=True,
)

OFFER_CONTRACTS = {c.name: c for c in (ADZUNA_OFFER, FT_LIGHT_OFFER, FT_FULL_OFFER)}

# Code tables: every listed field is required and non-null (after stripping).
CODE_TABLE_FIELDS = {
    "geo_regions": ("code", "libelle"),
    "geo_departments": ("code", "libelle"),
    "geo_communes": ("code", "libelle", "codePostal", "codeDepartement"),
    "referentials": ("code", "libelle"),
}
# Fields of a nested code object, checked only when the object is non-null.
CODE_TABLE_NESTED = {"geo_departments": {"region": ("code", "libelle")}}
