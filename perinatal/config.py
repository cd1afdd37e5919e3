"""Study parameters and site-specific code sets.

Every code a site must localize is a field of ``SiteCodes``; the jobs read them from ``Config`` and
never hard-code them. Another site passes its own, for example
``Config(codes=SiteCodes(height="301", blood_products={"rbc": 7}))``. ``Fixes`` switches on
corrections of known defects of the standard feature definitions; by default the
jobs compute the definitions as written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, fields

# Diagnosis flags: ICD-10 code patterns per flag, in output order.
# Notation: "X" exact code; "X*" any code starting with X; "X+" X itself or a code starting with "X.".
DIAGNOSIS_SETS: dict[str, str] = {
    "prior_pph": "O72.*",
    "prior_atonic_pph": "O72.1",
    "chronic_hypertension": "I10+ O10+ O11+",
    "gest_hypertension": "O13+",
    "pree_nosf": "O11+ O14.0* O14.9*",
    "pree_sf": "O14.1* O14.2*",
    "eclampsia": "O15+",
    "hellp": "O14.2*",
    "chronic_dm": "E11.9 O24.0 O24.1 O24.3 O24.8",
    "gest_dm": "O24.4*",
    "anemia": "D50+ D51+ D52+ D53+ D55+ D56+ D57+ D58+ D59.* O99.0",
    "obesity": "E66.* O99.21",
    "leiomyomas": "D25+",
    "polyhydramnios": "O40+",
    "multiple_gest": "O30+",
    "placenta_previa": "O44+",
    "placental_abruption": "O45+",
    "placenta_accreta": "O43.21*",
    "placenta_increta": "O43.22*",
    "placenta_percreta": "O43.23*",
    "antepartum_hemorrhage": "O44.1* O44.3* O44.5* O45.* O46.*",
    "fetal_demise": "O36.4*",
    "chorioamnionitis": "O41.12*",
    "art": "O09.81*",
    "small_for_gest_age": "O36.5*",
    "large_for_gest_age": "O36.6*",
    "seizure_disorder": "G40+",
    "tobacco_use": "O99.33* Z72.0*",
    "drug_use": "O99.32* F19+",
    "heart_disease": (
        "I05+ I06+ I07+ I08+ I09+ I20+ I21+ I22+ I23+ I24+ I25+ I30+ I40+ I41+ I42+ I43+ I44+ I45+ I46+ I47+ "
        "I48+ I49+ I50+ I51+ I5+"
    ),
    "thyroid_disease": "E00+ E01+ E02+ E03+ E04+ E05+ E06+ E07+",
    "renal_disease": "N17+ N18+ N19+",
    "asthma": "J45+",
    "depression": "F32+ F33+",
    "gi_disease": "K90+ K91+ K92+ K93+ K94+ O99.6",
    "thrombocytopenia": "D69.3 D69.4* D69.5* D69.6",
    "coagulopathy": "D65+ D66+ D67+ D68+ D69+ O72.3",
    "breech": "O32.1*",
    "prom": "O42+",
    "gbs": "O99.82*",
}


def _codes(default: dict) -> dict:
    return field(default_factory=lambda: dict(default))


@dataclass(frozen=True)
class SiteCodes:
    """Every code of the source system that the jobs look for; the defaults are one hospital's."""

    # Payor financial class to insurance group.
    insurance_groups: dict[str, tuple[str, ...]] = _codes(
        {
            "Private": ("1", "8", "10", "13", "103", "104", "108"),
            "Government": ("2", "3", "6", "7", "11", "100", "102", "105", "106", "109"),
            "Other": ("5", "9", "12", "101"),
            "Uninsured": ("4",),
        }
    )

    # Race codes to race group, and ethnic group codes to ethnicity.
    race_groups: dict[str, tuple[int, ...]] = _codes(
        {
            "White": (1,),
            "Black": (2,),
            "American Indian": (3,),
            "Asian": (4, 9, 10, 11, 12, 13, 14, 19),
            "Native Hawaiian": (5, 15, 16, 17, 18, 20),
        }
    )
    ethnicity_groups: dict[str, tuple[int, ...]] = _codes(
        {
            "Not Hispanic": (1,),
            "Hispanic": (2, 5, 6, 7, 8),
        }
    )

    # Flowsheet blood-loss volume measures (output column: measure id).
    blood_loss_measures: dict[str, str] = _codes(
        {
            "iu_tamponade_output": "1020001201",
            "vthh_tbl": "1020006075",
            "bc_tbl": "1028605",
            "ebl": "1221",
            "oncbcn_tp_vol_rm": "25204",
            "tbl": "8605",
        }
    )

    # Vital-sign flowsheet measures.
    height: str = "11"
    weight: str = "14"
    bmi: str = "301070"
    blood_pressure: str = "5"
    # first text, numeric maximum and minimum
    vital_signs: dict[str, str] = _codes({"pulse": "8", "hr": "301240", "rr": "9", "o2sat": "10", "temp": "6"})
    # latest text
    last_value_measures: dict[str, str] = _codes(
        {
            "fetal_heart_rate": "12012",
            "dtr_rue": "12301",
            "dtr_lue": "12302",
            "dtr_rle": "12303",
            "dtr_lle": "12305",
            "respiratory_support": "304005151",
            "flow_rate": "7922",
        }
    )
    ounces_to_kg: str = "0.0283495"

    # Hemorrhage-risk nursing checklist items.
    checklist_history_pph: str = "1020100679"
    checklist_prior_incision: str = "1020100676"
    checklist_accreta: str = "1020100687"
    checklist_previa: str = "1020100688"
    # answer texts, compared ignoring case and trailing spaces
    answer_family_hx_pph: str = "First degree relative with history of postpartum hemorrhage"
    answer_one_pph: str = "History of one postpartum hemorrhage"
    answer_more_pph: str = "History of more than one postpartum hemorrhage"
    answer_prior_cd: str = "Prior cesarean birth"
    answer_prior_incision: str = "Prior uterine incision"
    answer_previa: str = "Placenta previa"
    answer_low_lying: str = "Low lying placenta"
    answer_accreta: str = "Placenta accreta"
    answer_percreta: str = "Placenta percreta"
    # items reported as their greatest (or latest) answer text
    checklist_text_items: dict[str, str] = _codes(
        {
            "prior_vd": "1020100677",
            "fibroids": "1020100682",
            "polyhydramnios": "1020100685",
            "active_bleeding": "1020100686",
            "placental_abruption": "1020100691",
            "fetal_demise": "1020100831",
            "chorio": "1020100683",
            "induction": "1020100829",
            "prolonged": "1020100689",
            "prolonged_2nd": "1020100690",
            "bleeding_disorder": "1020100678",
        }
    )

    # Lab components: pregnancy labs.
    gbs_component: int = 13385
    glucose_tolerance: dict[str, int] = _codes({"glucose_50g": 4478, "glucose_1h": 4573, "glucose_2h": 4587, "glucose_3h": 4593})

    # Lab components: analytes before delivery (synonym components per analyte), in output order.
    lab_analytes: dict[str, tuple[int, ...]] = _codes(
        {
            "hemoglobin": (93, 10624, 10477, 4570),
            "hematocrit": (244, 5510, 10629),
            "mch": (1576930, 10208),
            "mchc": (1576932,),
            "mcv": (1576934,),
            "rdwcv": (1534437, 10638, 6807),
            "rdwsd": (264, 10637, 6806),
            "wbc": (1577876, 10621),
            "anc": (5878,),
            "platelet": (1577116, 10640),
            "na": (1537734, 5295, 11239),
            "k": (1534081, 5280, 11242, 10434),
            "bicarb": (1534119,),
            "cl": (1534101, 6176, 11246),
            "bun": (11250, 10432, 1526068),
            "creat": (269, 11255),
            "ast": (1526000, 11284),
            "alt": (1525870, 11282),
            "ap": (1525848, 11280),
            "bili": (1534076, 11273, 10826, 11274, 10827, 6758),
            "ca": (1558170, 11260),
            "ica": (5304,),
            "ldh": (11286, 10443),
            "uric_acid": (4649, 11258),
            "up24h": (5470, 10200),
        }
    )
    glucose_components: tuple[int, ...] = (1558034, 885, 5268, 11229)

    # Blood typing components.
    abo_components: tuple[int, ...] = (1810065, 13413, 2512)
    rh_components: tuple[int, ...] = (13421, 2519, 2513, 2521, 1511222, 1631699)
    rh_from_type_component: int = 13413

    # Blood products (output column: ordered procedure id).
    blood_products: dict[str, int] = _codes({"rbc": 58666, "platelets": 58667, "ffp": 58669, "cryo": 58670})

    # Medication administration actions.
    given_actions: tuple[str, ...] = ("1", "6", "12", "13", "124")
    dosing_actions: tuple[str, ...] = ("1", "6", "7", "9", "12", "13", "114", "117", "124", "143", "144", "145")

    # Concentration codes to dose factor; any other code gives 1.
    concentration_factors: dict[int, str] = _codes({37: "100", 81: "2", 83: "0.06"})

    # Drug exposure classes.
    magnesium_medication_id: int = 126576
    insulin_prefix: str = "insulin"
    oxytocin_prefix: str = "oxytocin"
    generic_classes: dict[str, tuple[str, ...]] = _codes(
        {
            "terbutaline": ("1692",),
            "nifedipine": ("163", "11701"),
            "indomethacin": ("10591", "2807", "2808"),
            "steroid": ("2336",),
            "cytotec": ("957",),
        }
    )
    antibiotic_groupers: tuple[int, ...] = (4080000030, 4080000016)
    antibiotic_excluded_generics: tuple[str, ...] = ("3015", "9766", "3011", "3014", "3010")  # penicillin G
    anticoagulant_grouper: int = 4080100032

    # Anesthetic generics: succinylcholine (four forms), rocuronium, sevoflurane, isoflurane.
    anesthetic_generics: tuple[str, ...] = ("11025", "11309", "1587", "8048", "4417", "4620", "1249")

    # Postpartum uterotonics by generic code, and tranexamic acid.
    methergine_generic: str = "1182"
    hemabate_generic: str = "1185"
    cytotec_generic: str = "957"
    txa_generics: tuple[str, ...] = ("2263", "11854")

    # Cesarean CPT codes.
    cesarean_cpt: tuple[str, ...] = ("59514", "59515", "59620")

    # Hospital stay classes counted as prior admissions, and the canceled status.
    prior_stay_classes: tuple[str, ...] = ("101", "104")
    canceled_stay_status: int = 6
    canceled_order_status: int = 4

    delivery_episode_type: int = 10
    preterm_outcome: int = 3


@dataclass(frozen=True)
class Fixes:
    """Opt-in corrections of the standard definitions (all off by default)."""

    one_row: bool = False  # one feature row per delivery: lowest delivery record, lowest postpartum values
    history_per_delivery: bool = False
    prior_hosp_key: bool = False
    anesthesia_member: bool = False
    invasive_either: bool = False
    keep_decimals: bool = False  # vital-sign numbers keep their decimals instead of being rounded to whole numbers
    unknown_parity: bool = False  # a missing parity or number of premature births stays missing instead of counting as 0
    numeric_labs: bool = False  # lab values before delivery as numbers: the latest one, not the greatest text
    split_doses: bool = False  # infusions that run across delivery count on both sides, each part once
    strictly_prior: bool = False  # history before the admission day, blood type and anesthetics up to delivery

    @classmethod
    def all(cls) -> Fixes:
        """Every correction at once."""
        return cls(**{f.name: True for f in fields(cls)})


@dataclass(frozen=True)
class Config:
    """Study window and every site code the jobs use."""

    study_start: dt.date = dt.date(2023, 7, 6)
    study_end: dt.date = dt.date(2024, 2, 1)  # exclusive
    codes: SiteCodes = field(default_factory=SiteCodes)
    diagnosis_sets: dict[str, str] = _codes(DIAGNOSIS_SETS)
    fixes: Fixes = Fixes()


DEFAULT_CONFIG = Config()
