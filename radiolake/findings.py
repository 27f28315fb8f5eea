"""Fixed vocabularies and constants of the radiograph study."""

# Manifest findings in model-output order: position k is output k of a head.
MANIFEST_FINDINGS = [
    "atelectasis",
    "cardiomegaly",
    "effusion",
    "infiltration",
    "mass",
    "nodule",
    "pneumonia",
    "pneumothorax",
    "consolidation",
    "edema",
    "emphysema",
    "fibrosis",
    "pleural_thickening",
    "hernia",
]

# Findings of the study label file, in file order.
STUDY_FINDINGS = [
    "no_finding",
    "enlarged_cardiomediastinum",
    "cardiomegaly",
    "lung_opacity",
    "lung_lesion",
    "edema",
    "consolidation",
    "pneumonia",
    "atelectasis",
    "pneumothorax",
    "pleural_effusion",
    "pleural_other",
    "fracture",
    "support_devices",
]

# The 19 text columns of a study label row, bound by name.
STUDY_LABEL_COLUMNS = ["path", "sex", "age", "frontal_lateral", "ap_pa"] + STUDY_FINDINGS

# Folder marker that every image origin and label path carries.
PATH_MARKER = "input/train/"

# Per-channel normalisation of model inputs, for R, G, B.
CHANNEL_MEANS = [0.485, 0.456, 0.406]
CHANNEL_STDS = [0.229, 0.224, 0.225]

# Validation-loss schedule of training.
INITIAL_BEST_LOSS = 999999.0
DEFAULT_LR = 0.01
DEFAULT_PATIENCE = 3
DEFAULT_BATCH_SIZE = 16

# The default saved head and the model treated as the external baseline.
DEFAULT_HEAD = "sgd_noflip_e5"
EXTERNAL_MODEL = "external_ref"
MODEL_NAMES = ["sgd_noflip", "sgd_flip", "adam_flip", "external_ref"]

# Piecewise-linear "jet" colour scale: (position, value) points per channel.
JET_RED = [(0.0, 0.0), (0.35, 0.0), (0.66, 1.0), (0.89, 1.0), (1.0, 0.5)]
JET_GREEN = [(0.0, 0.0), (0.125, 0.0), (0.375, 1.0), (0.64, 1.0), (0.91, 0.0), (1.0, 0.0)]
JET_BLUE = [(0.0, 0.5), (0.11, 1.0), (0.34, 1.0), (0.65, 0.0), (1.0, 0.0)]


def prob_column(finding: str) -> str:
    """Name of the exported score column of a finding."""
    return "prob_" + finding
