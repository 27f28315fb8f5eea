"""Reference SQL (DuckDB dialect) stating what several jobs return, over tables registered
under their names. Tests compare the Spark jobs with these statements."""

from radiolake.findings import CHANNEL_MEANS, CHANNEL_STDS, MANIFEST_FINDINGS, STUDY_LABEL_COLUMNS


def _nan(col: str) -> str:
    # DuckDB's isnan() misses some NaN bit patterns; their text form is still 'nan'.
    return f"(isnan({col}) OR lower(CAST({col} AS VARCHAR)) LIKE '%nan%')"


def _pos(col: str) -> str:
    return f"({col} > 0 AND NOT {_nan(col)})"


FOLD_COUNTS_SQL = """
SELECT fold, count(*) AS n_rows, count(DISTINCT image_index) AS n_images
FROM manifest GROUP BY fold
"""

LABEL_PREVALENCE_SQL = (
    "WITH m AS (SELECT DISTINCT * FROM manifest)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{f}' AS label, count(*) FILTER (WHERE {_pos(f)}) AS n_pos, count(*) AS n, "
        f"count(*) FILTER (WHERE {_pos(f)}) / count(*) AS share FROM m"
        for f in MANIFEST_FINDINGS
    )
)

PREVALENCE_BY_FOLD_SQL = (
    "WITH m AS (SELECT DISTINCT * FROM manifest WHERE fold IN ('train', 'val', 'test'))\n"
    + "\nUNION ALL\n".join(
        f"SELECT fold, '{f}' AS label, count(*) FILTER (WHERE {_pos(f)}) AS n_pos, count(*) AS n, "
        f"count(*) FILTER (WHERE {_pos(f)}) / count(*) AS share, "
        f"count(DISTINCT patient_id) FILTER (WHERE {_pos(f)}) AS n_patients FROM m GROUP BY fold"
        for f in MANIFEST_FINDINGS
    )
)

_PAIR_VALUES = ", ".join(
    f"('{f}', CASE WHEN {_pos('t.' + f)} THEN 1 ELSE 0 END, CAST(s.prob_{f} AS DOUBLE))" for f in MANIFEST_FINDINGS
)

JOIN_PREDICTIONS_TRUTH_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM manifest WHERE fold = 'test'),
     s AS (SELECT DISTINCT * FROM model_scores)
SELECT s.model_name, s.image_index, u.label, u.y, u.score
FROM s JOIN t ON s.image_index = t.image_index,
     LATERAL (VALUES {_PAIR_VALUES}) AS u(label, y, score)
"""

AUC_PER_LABEL_SQL = f"""
WITH p AS ({JOIN_PREDICTIONS_TRUTH_SQL}),
g AS (
  SELECT model_name, label, sum(y) AS n_pos, count(*) - sum(y) AS n_neg,
         count(*) FILTER (WHERE score IS NULL OR {_nan('score')}) AS bad
  FROM p GROUP BY model_name, label),
s AS (
  SELECT model_name, label, score, sum(y) AS pp, count(*) - sum(y) AS nn
  FROM p WHERE score IS NOT NULL AND NOT {_nan('score')} GROUP BY model_name, label, score),
r AS (
  SELECT *, coalesce(sum(nn) OVER (PARTITION BY model_name, label ORDER BY score
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM s),
a AS (SELECT model_name, label, sum(pp * (2 * below + nn)) AS num FROM r GROUP BY model_name, label)
SELECT g.model_name, g.label,
       CASE WHEN n_pos > 0 AND n_neg > 0 AND bad = 0 THEN num / (2.0 * n_pos * n_neg) END AS auc,
       n_pos, n_neg
FROM g LEFT JOIN a ON g.model_name = a.model_name AND g.label = a.label
"""

BCE_LOSS_SQL = f"""
WITH p AS ({JOIN_PREDICTIONS_TRUTH_SQL})
SELECT model_name,
       avg(-CASE WHEN y = 1 THEN (CASE WHEN score <= 0 THEN -100 ELSE greatest(ln(score), -100) END)
                 ELSE (CASE WHEN 1 - score <= 0 THEN -100 ELSE greatest(ln(1 - score), -100) END) END) AS loss,
       count(*) AS n_pairs
FROM p WHERE score IS NOT NULL GROUP BY model_name
"""

FILTER_FOLD_SQL = """
SELECT image_index, fold, patient_id, follow_up FROM manifest WHERE fold = 'test'
"""

LABEL_VECTOR_SQL = (
    "SELECT image_index, ["
    + ", ".join(f"CAST(floor(CASE WHEN {_pos(f)} THEN {f} ELSE 0 END) AS INTEGER)" for f in MANIFEST_FINDINGS)
    + "] AS labels, "
    + " + ".join(f"CASE WHEN {_pos(f)} AND {f} >= 1 THEN 1 ELSE 0 END" for f in MANIFEST_FINDINGS)
    + " AS n_positive FROM manifest"
)

JOIN_SUBSET_SQL = """
SELECT m.image_index, m.fold, m.patient_id FROM manifest m JOIN subset_list s ON m.image_index = s.image_index
"""

SEMI_JOIN_AVAILABLE_SQL = """
SELECT image_index, fold, patient_id FROM manifest m
WHERE EXISTS (SELECT 1 FROM image_files f WHERE split_part(f.path, '/', -1) = m.image_index)
"""

LIST_IMAGE_FILES_SQL = """
SELECT path, split_part(path, '/', -1) AS file_name, length FROM image_files WHERE suffix(path, '.png')
"""

PATH_KEY_SQL = """
SELECT path, replace(substr(path, strpos(path, 'input/train/')), 'input/train/', '') AS key FROM study_labels
"""

DEDUPE_TRAINING_LOG_SQL = """
WITH b AS (SELECT DISTINCT * FROM batch_losses),
m AS (SELECT *, max(attempt) OVER (PARTITION BY run_id, epoch) AS top FROM b)
SELECT run_id, epoch, phase, batch_idx, attempt, batch_size, loss, logged_at FROM m WHERE attempt = top
"""

EPOCH_LOSS_SQL = f"""
WITH d AS ({DEDUPE_TRAINING_LOG_SQL})
SELECT run_id, epoch, phase, max(attempt) AS attempt, sum(loss * batch_size) / sum(batch_size) AS loss,
       sum(batch_size) AS n_examples, count(*) AS n_batches
FROM d WHERE loss IS NOT NULL GROUP BY run_id, epoch, phase
"""

_EPOCH_LOG_SQL = f"""
WITH d AS ({DEDUPE_TRAINING_LOG_SQL})
SELECT run_id, epoch,
       sum(loss * batch_size) FILTER (WHERE phase = 'train') / sum(batch_size) FILTER (WHERE phase = 'train') AS train_loss,
       sum(loss * batch_size) FILTER (WHERE phase = 'val') / sum(batch_size) FILTER (WHERE phase = 'val') AS val_loss
FROM d WHERE loss IS NOT NULL GROUP BY run_id, epoch HAVING count(*) FILTER (WHERE phase = 'val') > 0
"""

BEST_EPOCH_SQL = f"""
WITH e AS ({_EPOCH_LOG_SQL}),
b AS (
  SELECT run_id, epoch, val_loss,
         least(coalesce(min(CASE WHEN NOT {_nan('val_loss')} THEN val_loss END) OVER (
               PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 999999), 999999)
           AS best_before
  FROM e),
i AS (SELECT *, coalesce(val_loss < best_before AND NOT {_nan('val_loss')}, false) AS improved FROM b)
SELECT run_id, epoch, val_loss, best_before, improved,
       CASE WHEN improved THEN val_loss ELSE best_before END AS best_loss,
       coalesce(max(CASE WHEN improved THEN epoch END) OVER (
           PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -1) AS best_epoch
FROM i
"""

LR_PLATEAU_SCHEDULE_SQL = f"""
WITH s AS ({BEST_EPOCH_SQL}),
w AS (SELECT *, coalesce(val_loss > best_before AND NOT {_nan('val_loss')}, false) AS worse FROM s)
SELECT run_id, epoch, worse,
       0.01 / pow(10, coalesce(sum(CAST(worse AS INTEGER)) OVER (
           PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS lr,
       0.01 / pow(10, sum(CAST(worse AS INTEGER)) OVER (
           PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS next_lr
FROM w
"""

_LABELS_LIST = "[" + ", ".join(f"CAST(floor(CASE WHEN {_pos(f)} THEN {f} ELSE 0 END) AS INTEGER)" for f in MANIFEST_FINDINGS) + "]"

EPOCH_LOG_SQL = _EPOCH_LOG_SQL

SCAN_MANIFEST_SQL = (
    "SELECT image_index, fold, patient_id, ["
    + ", ".join(f"CAST({f} AS DOUBLE)" for f in MANIFEST_FINDINGS)
    + "] AS findings, CAST("
    + " + ".join(f"CASE WHEN {f} IS NULL OR {_nan(f)} THEN 1 ELSE 0 END" for f in MANIFEST_FINDINGS)
    + " AS INTEGER) AS n_missing FROM manifest"
)

FILTER_POSITIVE_FINDING_SQL = """
WITH t AS (SELECT * FROM manifest WHERE fold = 'test')
SELECT image_index, fold, atelectasis AS value FROM t
WHERE (SELECT count(*) FROM t WHERE atelectasis = 1.0) = 0 OR atelectasis = 1.0
"""

SELECT_COHORT_SQL = f"""
SELECT image_index, fold, patient_id, {_LABELS_LIST} AS labels FROM manifest m
WHERE fold = 'test' AND EXISTS (SELECT 1 FROM image_files f WHERE split_part(f.path, '/', -1) = m.image_index)
"""

ASSIGN_MINIBATCHES_SQL = """
WITH t AS (SELECT image_index, patient_id, follow_up FROM manifest WHERE fold = 'test'),
p AS (SELECT image_index, row_number() OVER (ORDER BY image_index, patient_id, follow_up) - 1 AS position FROM t)
SELECT image_index, 1 AS epoch, position, position // 16 AS batch FROM p
"""

DENSE_ROW_INDEX_SQL = """
WITH v AS (SELECT image.origin AS origin FROM radiographs WHERE image.width > 0),
c AS (SELECT count(*) AS n FROM v),
o AS (SELECT origin, row_number() OVER (ORDER BY origin) - 1 AS idx FROM v)
SELECT origin, t.variant, idx + t.variant * c.n AS image_id FROM o, c, (VALUES (0), (1)) AS t(variant)
"""

_DECODED = "url_decode(replace(image.origin, '+', '%2B'))"
_MARK = "'input/train/'"


def _key(text: str) -> str:
    return f"replace(substr({text}, strpos({text}, {_MARK})), {_MARK}, '')"


IMAGE_FIELDS_SQL = f"""
WITH f AS (
  SELECT image.origin AS origin, image.height AS height, image.width AS width, image.nChannels AS n_channels,
         image.mode AS mode, CAST(octet_length(image.data) AS INTEGER) AS n_bytes, {_DECODED} AS d
  FROM radiographs)
SELECT origin, height, width, n_channels, mode, n_bytes,
       CASE WHEN strpos(d, {_MARK}) > 0 THEN {_key('d')} END AS key
FROM f
"""

BYTES_TO_TEXT_SQL = """
WITH h AS (SELECT image.origin AS origin, hex(image.data) AS x FROM radiographs WHERE image.width > 0)
SELECT origin,
       array_to_string(list_transform(range(0, least(length(x) // 2, 32)),
           lambda i: CAST((CAST('0x' || substr(x, 2 * i + 1, 2) AS INTEGER) + 128) % 256 - 128 AS VARCHAR)), ' ') AS text
FROM h
"""

GLOBAL_AVG_POOL_SQL = """
WITH d AS (SELECT DISTINCT * FROM feature_maps)
SELECT image_index,
       list_transform(range(0, channels), lambda c: list_avg(list_transform(
           fmap[c * height * width + 1 : (c + 1) * height * width], lambda v: greatest(CAST(v AS DOUBLE), 0.0)))) AS features
FROM d
"""

SIGMOID_HEAD_SQL = f"""
WITH p AS ({GLOBAL_AVG_POOL_SQL}),
h AS (SELECT label_idx, weights, bias FROM classifier_heads WHERE head_id = 'sgd_noflip_e5')
SELECT image_index, list(1 / (1 + exp(-(list_dot_product(h.weights, p.features) + h.bias))) ORDER BY label_idx) AS probs
FROM p CROSS JOIN h GROUP BY image_index
"""

_SCHEDULE_SQL = f"""
WITH s AS ({BEST_EPOCH_SQL}),
w AS (SELECT *, coalesce(val_loss > best_before AND NOT {_nan('val_loss')}, false) AS worse FROM s)
SELECT *, sum(CAST(worse AS INTEGER)) OVER (
           PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_decays
FROM w
"""

EARLY_STOP_SQL = f"""
WITH s AS ({_SCHEDULE_SQL}),
r AS (SELECT run_id, min(epoch) FILTER (WHERE epoch - best_epoch >= 3) AS first_stop, max(epoch) AS last_epoch
      FROM s GROUP BY run_id),
x AS (SELECT run_id, coalesce(first_stop, last_epoch) AS stop_epoch, first_stop IS NOT NULL AS stopped FROM r)
SELECT x.run_id, CAST(x.stop_epoch AS INTEGER) AS stop_epoch, x.stopped, s.best_epoch,
       CAST((SELECT count(*) FROM s s2 WHERE s2.run_id = x.run_id AND s2.epoch > x.stop_epoch) AS INTEGER) AS epochs_after_stop
FROM x JOIN s ON s.run_id = x.run_id AND s.epoch = x.stop_epoch
"""

RUN_SUMMARY_SQL = f"""
WITH s AS ({_SCHEDULE_SQL}),
r AS (SELECT run_id, count(*) AS epochs, min(epoch) FILTER (WHERE epoch - best_epoch >= 3) AS first_stop,
             max(epoch) AS last_epoch FROM s GROUP BY run_id),
x AS (SELECT run_id, epochs, coalesce(first_stop, last_epoch) AS stop_epoch, first_stop IS NOT NULL AS stopped FROM r)
SELECT x.run_id, CAST(x.epochs AS INTEGER) AS epochs, s.best_epoch,
       CASE WHEN s.best_epoch >= 0 THEN s.best_loss END AS best_val_loss,
       CAST(s.n_decays AS INTEGER) AS n_decays, 0.01 / pow(10, s.n_decays) AS final_lr,
       CAST(x.stop_epoch AS INTEGER) AS stop_epoch, x.stopped AS stopped_early
FROM x JOIN s ON s.run_id = x.run_id AND s.epoch = x.stop_epoch
"""

COMPARE_MODEL_AUCS_SQL = f"""
WITH a AS ({AUC_PER_LABEL_SQL}),
w AS (SELECT label,
             max(auc) FILTER (WHERE model_name = 'sgd_noflip') AS auc_sgd_noflip,
             max(auc) FILTER (WHERE model_name = 'sgd_flip') AS auc_sgd_flip,
             max(auc) FILTER (WHERE model_name = 'adam_flip') AS auc_adam_flip,
             max(auc) FILTER (WHERE model_name = 'external_ref') AS auc_external_ref
      FROM a GROUP BY label),
c AS (SELECT label, t.m, t.v FROM w,
             LATERAL (VALUES ('sgd_noflip', auc_sgd_noflip), ('sgd_flip', auc_sgd_flip), ('adam_flip', auc_adam_flip)) AS t(m, v)
      WHERE t.v IS NOT NULL),
b AS (SELECT label, first(m ORDER BY v DESC, m ASC) AS best_model, max(v) AS best_auc FROM c GROUP BY label)
SELECT w.label, auc_sgd_noflip, auc_sgd_flip, auc_adam_flip, auc_external_ref, best_model, best_auc,
       CASE WHEN best_auc IS NOT NULL AND auc_external_ref IS NOT NULL THEN best_auc > auc_external_ref END AS beats_baseline,
       best_auc - auc_external_ref AS margin
FROM w LEFT JOIN b ON w.label = b.label
"""

PATIENTS_ACROSS_FOLDS_SQL = """
WITH r AS (SELECT DISTINCT patient_id, fold, image_index FROM manifest WHERE fold IN ('train', 'val', 'test')),
c AS (SELECT patient_id, count(*) FILTER (WHERE fold = 'train') AS n_train, count(*) FILTER (WHERE fold = 'val') AS n_val,
             count(*) FILTER (WHERE fold = 'test') AS n_test FROM r GROUP BY patient_id),
f AS (SELECT *, CAST((n_train > 0)::INTEGER + (n_val > 0)::INTEGER + (n_test > 0)::INTEGER AS INTEGER) AS n_folds FROM c)
SELECT patient_id, n_train, n_val, n_test, n_folds FROM f WHERE n_folds > 1
"""

FETCH_EXAMPLES_SQL = f"""
WITH i AS (SELECT image.origin AS origin, image.width AS width, image.height AS height, image.nChannels AS n_channels,
                  split_part({_DECODED}, '/', -1) AS image_index
           FROM radiographs WHERE image.width > 0)
SELECT m.image_index, i.origin, i.width, i.height, i.n_channels
FROM manifest m JOIN i ON m.image_index = i.image_index WHERE m.fold = 'test'
"""

_LABEL_COLUMNS = [
    "path", "sex", "age", "frontal_lateral", "ap_pa", "no_finding", "enlarged_cardiomediastinum", "cardiomegaly",
    "lung_opacity", "lung_lesion", "edema", "consolidation", "pneumonia", "atelectasis", "pneumothorax",
    "pleural_effusion", "pleural_other", "fracture", "support_devices",
]

_PAIRS_SQL = f"""
SELECT l.*, i.origin, i.width, i.height, i.n_channels, i.key
FROM (SELECT image.origin AS origin, image.width AS width, image.height AS height, image.nChannels AS n_channels,
             {_key(_DECODED)} AS key FROM radiographs WHERE image.width > 0) i
JOIN study_labels l ON i.key = {_key('l.path')}
"""

JOIN_IMAGES_LABELS_SQL = f"""
SELECT key, origin, path, width, height, n_channels, {", ".join(_LABEL_COLUMNS[1:])} FROM ({_PAIRS_SQL})
"""

REKEY_LABELS_SQL = f"""
WITH p AS ({_PAIRS_SQL}),
c AS (SELECT count(*) AS n FROM p),
o AS (SELECT *, row_number() OVER (ORDER BY key, {", ".join(c + " NULLS FIRST" for c in _LABEL_COLUMNS)}, origin) - 1 AS idx FROM p)
SELECT idx + t.variant * c.n AS image_id, CAST(idx + t.variant * c.n AS VARCHAR) AS path, {", ".join(_LABEL_COLUMNS[1:])}
FROM o, c, (VALUES (0), (1)) AS t(variant)
"""


def _ok(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT {_nan(x)})"


_NAMES = "[" + ", ".join(f"'{f}'" for f in MANIFEST_FINDINGS) + "]"

TOP_CLASS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM model_scores),
v AS (SELECT model_name, image_index, [{", ".join(f"CAST(prob_{f} AS DOUBLE)" for f in MANIFEST_FINDINGS)}] AS vals FROM s),
f AS (SELECT *, list_filter(vals, lambda x: {_ok('x')}) AS ok FROM v),
m AS (SELECT *, list_max(ok) AS top FROM f)
SELECT model_name, image_index,
       CASE WHEN top IS NOT NULL THEN CAST(list_position(vals, top) - 1 AS INTEGER) END AS top_idx,
       CASE WHEN top IS NOT NULL THEN {_NAMES}[list_position(vals, top)] END AS top_label,
       top AS top_prob,
       CASE WHEN top IS NOT NULL THEN exp(top) / list_sum(list_transform(ok, lambda x: exp(x))) END AS top_softmax
FROM m
"""

AUC_PER_LABEL_BINNED_SQL = f"""
WITH p AS ({JOIN_PREDICTIONS_TRUTH_SQL}),
g AS (
  SELECT model_name, label, sum(y) AS n_pos, count(*) - sum(y) AS n_neg,
         count(*) FILTER (WHERE NOT {_ok('score')}) AS bad
  FROM p GROUP BY model_name, label),
h AS (
  SELECT model_name, label, least(greatest(floor(score * 1000), 0), 999) AS b, sum(y) AS pp, count(*) - sum(y) AS nn
  FROM p WHERE {_ok('score')} GROUP BY model_name, label, b),
r AS (
  SELECT *, coalesce(sum(nn) OVER (PARTITION BY model_name, label ORDER BY b
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM h),
a AS (SELECT model_name, label, sum(pp * (2 * below + nn)) AS num FROM r GROUP BY model_name, label)
SELECT g.model_name, g.label,
       CASE WHEN n_pos > 0 AND n_neg > 0 AND bad = 0 THEN num / (2.0 * n_pos * n_neg) END AS auc, n_pos, n_neg
FROM g LEFT JOIN a ON g.model_name = a.model_name AND g.label = a.label
"""

EXPORT_RESULTS_CSV_SQL = f"""
SELECT label, auc FROM ({AUC_PER_LABEL_SQL}) WHERE model_name = 'sgd_noflip'
"""

CHECKPOINT_HEAD_SQL = """
SELECT label_idx, label, weights, bias, best_loss, best_epoch, lr, seed FROM classifier_heads WHERE head_id = 'sgd_noflip_e5'
"""

APPEND_TRAINING_LOG_SQL = f"""
SELECT epoch, train_loss, val_loss FROM ({_EPOCH_LOG_SQL}) WHERE run_id = 4242424242
"""

TRAINING_LOG_STREAM_SQL = _EPOCH_LOG_SQL

_HEAD = "SELECT label_idx, label, weights, bias FROM classifier_heads WHERE head_id = 'sgd_noflip_e5'"


def _cells(weights: str, relu: bool) -> str:
    value = "CAST(fmap[k * height * width + i + 1] AS DOUBLE)"
    if relu:
        value = f"greatest({value}, 0.0)"
    return (
        "list_transform(range(0, height * width), lambda i: list_sum(list_transform(range(0, channels), "
        f"lambda k: {weights}[k + 1] * {value})))"
    )


def _minmax(cam: str) -> str:
    return (
        f"list_transform({cam}, lambda v: CASE WHEN list_max({cam}) = list_min({cam}) THEN 0 "
        f"ELSE CAST(floor(255.0 * (v - list_min({cam})) / (list_max({cam}) - list_min({cam}))) AS INTEGER) END)"
    )


CAM_RAW_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM feature_maps), h AS ({_HEAD})
SELECT image_index, label_idx, label, {_cells('weights', False)} AS cam, height, width FROM d CROSS JOIN h
"""

CAM_MINMAX_SQL = f"""
WITH r AS ({CAM_RAW_SQL})
SELECT image_index, label, {_minmax('cam')} AS cam, height, width FROM r WHERE label = 'atelectasis'
"""


def _log_ratio(maps: str) -> str:
    return f"""
WITH d AS ({maps}), h AS ({_HEAD} AND label = 'atelectasis'),
pr AS (SELECT prior FROM finding_priors WHERE label = 'atelectasis')
SELECT image_index, h.label,
       list_transform({_cells('weights', True)}, lambda z: ln(1.0 / (1.0 + exp(-(z + bias))) / prior)) AS cam, height, width
FROM d CROSS JOIN h CROSS JOIN pr
"""


CAM_LOG_RATIO_SQL = _log_ratio("SELECT DISTINCT * FROM feature_maps")

EXPLAIN_LABEL_LOG_RATIO_SQL = _log_ratio(
    """SELECT DISTINCT f.* FROM feature_maps f WHERE f.image_index IN (
         SELECT image_index FROM manifest t WHERE fold = 'test'
         AND ((SELECT count(*) FROM manifest WHERE fold = 'test' AND atelectasis = 1.0) = 0 OR atelectasis = 1.0))"""
)

PREDICTIONS_WIDE_SQL = f"""
WITH s AS ({SIGMOID_HEAD_SQL}),
t AS (SELECT DISTINCT * FROM manifest WHERE fold = 'test')
SELECT t.image_index,
       {", ".join(f"s.probs[{k + 1}] AS prob_{f}" for k, f in enumerate(MANIFEST_FINDINGS))},
       {", ".join(f"CAST(floor(CASE WHEN {_pos('t.' + f)} THEN t.{f} ELSE 0 END) AS INTEGER) AS {f}" for f in MANIFEST_FINDINGS)}
FROM t JOIN s ON t.image_index = s.image_index
"""

_SCORE_PAIRS = ", ".join(
    f"('{f}', CASE WHEN {_pos('t.' + f)} THEN 1 ELSE 0 END, s.probs[{k + 1}])" for k, f in enumerate(MANIFEST_FINDINGS)
)

SCORE_TEST_FOLD_SQL = f"""
WITH s AS ({SIGMOID_HEAD_SQL}),
t AS (SELECT DISTINCT * FROM manifest WHERE fold = 'test'),
p AS (SELECT u.label, u.y, u.score FROM t JOIN s ON t.image_index = s.image_index, LATERAL (VALUES {_SCORE_PAIRS}) AS u(label, y, score)),
g AS (SELECT label, sum(y) AS n_pos, count(*) - sum(y) AS n_neg FROM p GROUP BY label),
c AS (SELECT label, score, sum(y) AS pp, count(*) - sum(y) AS nn FROM p GROUP BY label, score),
r AS (SELECT *, coalesce(sum(nn) OVER (PARTITION BY label ORDER BY score
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c),
a AS (SELECT label, sum(pp * (2 * below + nn)) AS num FROM r GROUP BY label)
SELECT g.label, CASE WHEN n_pos > 0 AND n_neg > 0 THEN num / (2.0 * n_pos * n_neg) END AS auc
FROM g LEFT JOIN a ON g.label = a.label
"""

BATCH_PREDICT_SQL = f"""
WITH k AS (SELECT DISTINCT image_index FROM manifest
           WHERE fold = 'test' AND image_index IN (SELECT image_index FROM feature_maps)),
pos AS (SELECT image_index, row_number() OVER (ORDER BY image_index) - 1 AS position FROM k),
s AS ({SIGMOID_HEAD_SQL})
SELECT pos.image_index, position, position // 16 AS batch, list_transform(s.probs, lambda x: CAST(x AS FLOAT)) AS probs
FROM pos JOIN s ON pos.image_index = s.image_index
"""

EXPLAIN_TOP_CLASS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM feature_maps),
s AS ({SIGMOID_HEAD_SQL}),
w AS (SELECT list(weights ORDER BY label_idx) AS W FROM classifier_heads WHERE head_id = 'sgd_noflip_e5'),
t AS (SELECT d.*, s.probs, list_position(s.probs, list_max(s.probs)) AS pos1 FROM d JOIN s ON d.image_index = s.image_index),
c AS (SELECT t.*, {_cells('W[pos1]', False)} AS raw FROM t CROSS JOIN w)
SELECT image_index, CAST(pos1 - 1 AS INTEGER) AS top_idx, {_NAMES}[pos1] AS top_label, probs[pos1] AS top_prob,
       exp(probs[pos1]) / list_sum(list_transform(probs, lambda x: exp(x))) AS top_softmax,
       {_minmax('raw')} AS cam, height, width
FROM c
"""

UNMATCHED_KEYS_SQL = f"""
WITH i AS (SELECT image.origin AS origin, {_key(_DECODED)} AS key FROM radiographs WHERE image.width > 0),
l AS (SELECT path, {_key('path')} AS key FROM study_labels)
SELECT 'image' AS side, key, origin AS source FROM i WHERE key NOT IN (SELECT key FROM l)
UNION ALL
SELECT 'label' AS side, key, path AS source FROM l WHERE key NOT IN (SELECT key FROM i)
"""

SCAN_IMAGES_SQL = """
SELECT image.origin AS origin, image.height AS height, image.width AS width, image.nChannels AS n_channels,
       image.mode AS mode, image.data AS data, CAST(octet_length(image.data) AS INTEGER) AS n_bytes
FROM radiographs WHERE image.width > 0
"""

# Every row passes the path check or the statement fails, as the job does.
SCAN_STUDY_LABELS_SQL = f"""
SELECT {", ".join(STUDY_LABEL_COLUMNS)}
FROM study_labels
WHERE CASE WHEN path IS NULL OR strpos(path, {_MARK}) = 0 THEN error('a path lacks the folder marker') ELSE true END
"""

DUPLICATE_IMAGES_SQL = """
WITH k AS (
  SELECT image.origin AS origin,
         sha256(CAST(concat_ws('x', image.width, image.height, image.nChannels) || ':' AS BLOB) || image.data) AS pixel_hash
  FROM radiographs WHERE image.width > 0),
g AS (SELECT pixel_hash, count(*) AS group_size, min(origin) AS first_origin FROM k GROUP BY pixel_hash)
SELECT origin, pixel_hash, group_size, first_origin FROM k JOIN g USING (pixel_hash)
"""

# Pixel statements split the hex text of the bytes once into a list of pairs: byte k is b[k + 1].
_VALID_HEX = """SELECT image.origin AS origin, image.height AS h, image.width AS w, image.nChannels AS c,
         image.mode AS mode, hex(image.data) AS x, regexp_extract_all(hex(image.data), '..') AS b
  FROM radiographs WHERE image.width > 0"""


def _byte(k: str) -> str:
    return f"CAST('0x' || b[({k}) + 1] AS INTEGER)"


IMAGE_HFLIP_SQL = f"""
WITH v AS ({_VALID_HEX})
SELECT origin, h AS height, w AS width, c AS n_channels, mode,
       unhex(array_to_string(list_transform(range(0, h * w * c),
           lambda i: b[(i // (w * c)) * w * c + (w - 1 - (i % (w * c)) // c) * c + i % c + 1]), '')) AS data
FROM v
"""

IMAGE_TO_GRAY_SQL = f"""
WITH v AS ({_VALID_HEX})
SELECT origin, h AS height, w AS width, 1 AS n_channels,
       CASE WHEN c = 1 THEN unhex(x)
            ELSE unhex(array_to_string(list_transform(range(0, h * w),
                lambda p: lpad(hex((299 * {_byte('p * c + 2')} + 587 * {_byte('p * c + 1')} + 114 * {_byte('p * c')} + 500) // 1000), 2, '0')), ''))
       END AS data
FROM v
"""

_MIRRORED = "unhex(array_to_string(list_transform(range(0, h * w * c), lambda i: b[(i // (w * c)) * w * c + (w - 1 - (i % (w * c)) // c) * c + i % c + 1]), ''))"

AUGMENT_UNION_SQL = f"""
WITH v AS ({_VALID_HEX})
SELECT origin, 0 AS variant, h AS height, w AS width, c AS n_channels, unhex(x) AS data FROM v
UNION ALL
SELECT origin, 1 AS variant, h AS height, w AS width, c AS n_channels, {_MIRRORED} AS data FROM v
"""

IMAGE_TO_RGB_SQL = f"""
WITH v AS ({_VALID_HEX})
SELECT origin, h AS height, w AS width, 3 AS n_channels, 16 AS mode,
       CASE WHEN c = 3 THEN unhex(x)
            ELSE unhex(array_to_string(list_transform(range(0, h * w * 3),
                lambda i: b[(CASE WHEN c = 1 THEN i // 3 ELSE (i // 3) * c + i % 3 END) + 1]), ''))
       END AS data
FROM v
"""


def center_crop_sql(size: int = 24) -> str:
    """The central size x size square of each colour image; offsets are rounded half to even."""
    half = "CASE WHEN ({d}) % 2 = 0 OR (({d}) // 2) % 2 = 0 THEN ({d}) // 2 ELSE ({d}) // 2 + 1 END"
    return f"""
WITH r AS (SELECT origin, height AS h, width AS w, regexp_extract_all(hex(data), '..') AS b FROM ({IMAGE_TO_RGB_SQL}) WHERE height >= {size} AND width >= {size}),
o AS (SELECT *, {half.format(d=f"w - {size}")} AS l, {half.format(d=f"h - {size}")} AS t FROM r)
SELECT origin, CAST(l AS INTEGER) AS "left", CAST(t AS INTEGER) AS top, {size} AS height, {size} AS width,
       unhex(array_to_string(list_transform(range(0, {size * size * 3}),
           lambda i: b[((t + i // {size * 3}) * w + l + (i % {size * 3}) // 3) * 3 + i % 3 + 1]), '')) AS data
FROM o
"""


IMAGE_CENTER_CROP_SQL = center_crop_sql(24)


def _tensor_sql(normalize: bool) -> str:
    """Channel-major R, G, B values of each colour image, byte / 255, normalised per channel if asked."""
    value = "CAST(CAST('0x' || b[(i % (h * w)) * 3 + (2 - i // (h * w)) + 1] AS INTEGER) AS DOUBLE) / 255"
    if normalize:
        means = ", ".join(repr(m) for m in CHANNEL_MEANS)
        stds = ", ".join(repr(s) for s in CHANNEL_STDS)
        value = f"({value} - ([{means}]::DOUBLE[])[i // (h * w) + 1]) / ([{stds}]::DOUBLE[])[i // (h * w) + 1]"
    return f"""
WITH r AS (SELECT origin, height AS h, width AS w, regexp_extract_all(hex(data), '..') AS b FROM ({IMAGE_TO_RGB_SQL}))
SELECT origin, list_transform(range(0, 3 * h * w), lambda i: CAST({value} AS FLOAT)) AS tensor, [3, h, w] AS shape
FROM r
"""


IMAGE_TO_TENSOR_SQL = _tensor_sql(False)

TENSOR_NORMALIZE_SQL = _tensor_sql(True)
