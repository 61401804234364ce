SELECT table_date, act_no, status_pba_code AS status, warn_mark, warn_date,
    coalesce(warn_mark = 'B', false) AS marked,
    coalesce(status_ectrl_flg = 'Y', false) AS derived,
    CASE WHEN warn_release_date IS NULL OR warn_date >= warn_release_date THEN warn_mark END AS effective_mark,
    CASE WHEN status_ectrl_flg = 'Y' THEN coalesce(status_pba_code, '') || '(衍管)' ELSE status_pba_code END AS status_label
FROM warning_flags_rows
WHERE act_no <> '' AND is_valid_act_flg = 'Y'
QUALIFY row_number() OVER (PARTITION BY table_date, act_no ORDER BY warn_date DESC NULLS LAST,
    warn_release_date DESC NULLS LAST, warn_mark DESC NULLS LAST, status_pba_code DESC NULLS LAST,
    status_ectrl_flg DESC NULLS LAST) = 1
