"""The built-in rule pack."""

# Rules for vendor names, manufacturer aliases and accelerator models. Maps (rule set, target column) to
# (pattern, label) pairs in priority order.
DEFAULT_RULES = {
    ("accelerator_vendor", "accelerator"): [
        (r"\bnvidia\b", "NVIDIA"),
        (
            r"\bintel\s+(data\s+center\s+gpu|xeon\s+max|ponte\s+vecchio|max\s+\d|gpu\s+max)\b",
            "Intel",
        ),
        (r"\b(instinct|mi\d{2,4}\w*)\b", "AMD"),
    ],
    ("cpu_vendor", "cpu_text"): [
        (r"\b(amd|epyc|opteron|athlon|zen-\d|mi\d{3})\b", "AMD"),
        (r"\b(nvidia|grace)\b", "NVIDIA"),
        (
            r"\b(intel|xeon|pentium|itanium|phi|skylake|sapphire rapids|cascade lake|ice lake|cooper lake)\b",
            "Intel",
        ),
        (r"\b(arm|armv\d|neoverse|a64fx|ampere|thunderx|graviton)\b", "ARM"),
    ],
    ("manufacturer_group", "manufacturer"): [
        (r"asustek|\basus\b", "ASUSTeK"),
        (r"\bnvidia\b", "NVIDIA"),
        (r"\b(hpe|cray)\b|hewlett\s*packard|hp\s*enterprise", "HPE"),
        (r"\bdell\b", "Dell"),
        (r"\blenovo\b", "Lenovo"),
        (r"\bibm\b", "IBM"),
        (r"\bfujitsu\b", "Fujitsu"),
        (r"\bsugon\b|dawning", "Sugon"),
        (r"\binspur\b", "Inspur"),
        (r"\b(atos|bull)\b", "Atos"),
        (r"\bintel\b", "Intel"),
        (r"\bamd\b", "AMD"),
    ],
    ("nvidia_family", "accelerator"): [
        (r"\bg?b200\b", "B200 (incl. GB200, HGX B200, DGX B200)"),
        (r"\bg?h200\b", "H200 (incl. GH200, HGX H200, H100/H200)"),
        (r"\bh100\b", "H100"),
    ],
    ("nvidia_detail", "accelerator"): [
        ("a100", "A100 variants"),
        ("volta|gv100", "Volta GV100"),
        ("v100", "Tesla V100"),
        ("gp100", "Tesla GP100"),
        ("p100", "Tesla P100"),
        (r"\ba40\b", "A40"),
    ],
    ("amd_family", "accelerator"): [
        (r"\bmi355", "MI355X"),
        (r"\bmi300x\b", "MI300X"),
        (r"\bmi300a\b", "MI300A"),
        (r"\bmi2\d\d", "MI200 series (MI250X, MI210)"),
    ],
    ("intel_family", "accelerator"): [
        ("max ?1550", "Data Center GPU Max 1550"),
        ("max", "Data Center GPU Max"),
    ],
}
